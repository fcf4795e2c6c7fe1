"""Test the corpus CLI commands. The credential, email address and chat turn are synthetic."""

import pytest

from patronage.llm.cli import main
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_documents_from_texts, generate_text


def test_each_command_reads_previous_output(spark, folder):
    sensitive_text = f"{generate_text(1, 30)} password=made-up-1 of nobody@example.org"
    make_documents_from_texts(
        spark, [generate_text(0, 30), generate_text(0, 30), sensitive_text, "too short"]
    ).write.parquet(latest_path := f"{folder}/raw")
    for command, *options in map(
        str.split,
        [
            "clean --documents",
            "deduplicate --documents",
            "redact-secrets --documents",
            "redact-personal-data --documents",
            "mix --scale 2 --weights web=1 --documents",
            "shard --shards 2 --documents",
            "encode --documents",
            "decode --tokens",
        ],
    ):
        assert (
            main([command, *options, latest_path, "--output", f"{folder}/{command}"])
            == 0
        )
        latest_path = f"{folder}/{command}"
    result_df = spark.read.parquet(latest_path)
    expected_texts = {
        0: generate_text(0, 30),
        2: f"{generate_text(1, 30)} [ASSIGN] of [EMAIL]",
    }
    assert_same_rows(
        result_df.select("doc_id", "text", "epoch"),
        [(*row, epoch) for row in expected_texts.items() for epoch in (0, 1)],
    )
    assert_same_rows(
        result_df.select("shard", "slot"), [(0, 0), (0, 1), (1, 0), (1, 1)]
    )


def test_extract_text_format_chats_and_search_commands(spark, folder):
    schema = (
        "url string, html string, conv_id long, turn long, role string, text string, "
    )
    rows = [
        ("http://a", "<nav>menu</nav><p>story", n, 0, "user", "hi", n, [n + 1.0])
        for n in (0, 1)
    ]
    documents(
        spark, rows, schema + "vec_id long, embedding array<double>"
    ).write.parquet(input_path := f"{folder}/table")

    def run_command(command: str, *options: str):
        assert main([command, *options, "--output", f"{folder}/{command}"]) == 0
        return spark.read.parquet(f"{folder}/{command}")

    assert_same_rows(
        run_command("extract-text", "--pages", input_path).select("text"),
        [("story",)] * 2,
    )
    chats_df = run_command("format-chats", "--turns", input_path)
    assert_same_rows(
        chats_df.select("formatted"), [("<turn>user<content>hi</turn>\n",)] * 2
    )
    assert_same_rows(
        run_command("search", "--queries", input_path, "--candidates", input_path),
        [(0, 1, 1, 2.0), (1, 1, 0, 2.0)],
    )


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("encode", "already exists"),
        ("encode --vocabulary nowhere", "No such file"),
        ("mix --weights 3", "=WEIGHT"),
    ],
)
def test_reports_errors_without_overwriting_output(
    spark, folder, capsys, command, complaint
):
    make_documents_from_texts(spark, ["keep me"]).write.parquet(folder)
    assert main([*command.split(), "--documents", folder, "--output", folder]) == 1
    assert complaint in capsys.readouterr().err
    assert spark.read.parquet(folder).first().text == "keep me"
