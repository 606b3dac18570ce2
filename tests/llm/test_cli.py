"""End-to-end test of the corpus CLI commands on a few synthetic documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from gradelake.llm import cli
from gradelake.llm.token_files import read_token_files
from tests.llm.support import documents, numbered, random_text
from tests.support import collect_sorted_rows


def test_commands_chain_into_pipeline(spark, folder, word_tokenizer, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    text = random_text(1, 100)
    question = random_text("question", 10)
    texts = [
        text,
        "123",
        text,
        f"{text} more",
        f"{text} {numbered('th', 90)} CC BY",
        question,
    ]
    docs_df = documents(spark, *texts).withColumns(
        dict.fromkeys(["lang", "domain"], F.lit("north"))
    )
    docs_df.write.parquet(str(folder / "0"))
    documents(spark, question).toDF("item_id", "text").write.parquet(
        str(folder / "benchmark")
    )

    commands = [
        (["languages"], [0, 2, 3, 4, 5]),
        (["dedup"], [0, 3, 4, 5]),
        (["near-dedup"], [0, 4, 5]),
        (["decontaminate", folder / "benchmark"], [0, 4]),
        (["cut-repeats"], [0, 4]),
        (["mix", folder / "0", '{"north": 1}', "--size", 2], [0, 0, 4, 4]),
        (["licenses"], [0, 0, 4, 4]),
    ]
    for step, ((command, *options), expected_ids) in enumerate(commands):
        source, target = (str(folder / str(index)) for index in (step, step + 1))
        cli.main([command, source, target, *map(str, options)])
        assert [
            doc_id for doc_id, *_ in collect_sorted_rows(spark.read.parquet(target))
        ] == expected_ids
    assert (92, ["cc-by"]) in collect_sorted_rows(
        spark.read.parquet(target), "n_words", "labels"
    )

    cli.main(["tokenize", source, str(folder / "tokens"), str(word_tokenizer), "2"])
    assert read_token_files(folder / "tokens").count() == 4
