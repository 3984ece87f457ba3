"""The stages from documents to tokens, on a small made-up table."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from panelhouse.llm.byte_pairs import RANKS_FILE, decode

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def test_documents_become_tokens(spark, scratch):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(500)]
    clean = [" ".join(rng.choices(words, k=rng.randrange(40, 90))) for _ in range(120)]
    toxic = [f"{text} vile scum {text[:20]} vile scum" for text in (" ".join(rng.choices(words, k=30)) for _ in range(60))]
    near = clean[5].rsplit(" ", 1)[0] + " changed"
    texts = [*clean, *toxic, clean[3], clean[3].upper(), near, None, "", None]
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, scratch))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r["doc_id"] for r in docs.collect()}
    assert not kept["toxicity"] & set(range(120, 180)) and set(range(120)) <= kept["toxicity"]
    assert not kept["exact duplicates"] & {3, 180} and 181 in kept["exact duplicates"]
    assert len({5, 182} & kept["near duplicates"]) == 1
    assert kept["source mixture"] <= kept["near duplicates"]

    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "source", "n_tokens", "ids"]
    read = decode(out.select("doc_id", "ids"), RANKS).select("doc_id", F.col("decoded").cast("string").alias("text")).collect()
    assert {r["doc_id"] for r in read} == kept["source mixture"]
    assert all(r["text"] == (texts[r["doc_id"]] or "") for r in read)
