"""End-to-end jobs: each takes its inputs and an output folder, writes its results and returns them."""
