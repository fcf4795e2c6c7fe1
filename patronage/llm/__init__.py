"""Text corpus preprocessing for language model training.

========================  ==========================================================================
``quality``               Compute text metrics, strip per-host boilerplate, drop low-content texts
``near_duplicates``       Cluster near-duplicates with b-bit MinHash and keep one per cluster
``secret_scan``           Detect credentials by pattern matching and low compressibility
``personal_data``         Detect PII with a weakly supervised classifier
``site_templates``        Extract the main text of web pages by removing each site's template
``chat``                  Format conversations with text, image, audio and document parts
``mixing``                Mix sources to target weights, upsampling the small ones
``sharding``              Split a corpus into shards, minimizing the maximum shard size
``bpe``                   Encode and decode with a byte-level BPE vocabulary
``search``                Run exact top-k inner product search for each query vector
========================  ==========================================================================

``python -m patronage.llm`` runs each as a command. Nothing else in the library depends on this package.
"""
