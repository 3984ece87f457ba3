"""Fill-in-the-middle texts against a plain version and an exact round trip."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from panelhouse.llm.infilling import fill_in_middle, restored

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n string, form string, h1 string, output string"


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 80 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(units), form, len(prefix), len(middle), output


def test_fill_in_middle(spark):
    rng = random.Random(2)
    # Made-up texts of letters, marks' pieces and all kinds of white space.
    texts = ["".join(rng.choices("ab<>PSMéж漢😀\0 \n\t\r\v\f ", k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " ", "<P", "a<M>b", "word " * 300_000, "x" * 100_000, texts[5], texts[5]]
    rows = [*enumerate(texts), (None, "one two three"), (7, texts[7])]
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in rows], SCHEMA).repartition(3)
    made = fill_in_middle(docs)
    found = made.withColumn("again", restored(F.col("output"), F.col("form"))).collect()
    key = repr
    assert sorted((tuple(r)[:-1] for r in found), key=key) == sorted((plainly(*r) for r in rows), key=key)
    assert sorted((repr((r["doc_id"], r["again"])) for r in found)) == sorted(repr((i, t or "")) for i, t in rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
