"""Rearranged texts, compared with a direct cut of each whole text, and restored."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from farebox.llm import infilling
from farebox.llm.texts import Texts


def direct(key: object, text: str | None, plain: int = 10, suffix_first: int = 20) -> tuple:
    """(units, form, characters of the prefix and the middle, output)."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_direct_cuts_and_restore_the_text(spark, docs, none):
    odd = ["has <S> inside", "<", "<S", "ends with <S", "S><M", "a" * 50_000, "é" * 3000, "x\r\n\t y" * 2000, "日本 text", "\U0001f600ab"]
    more = spark.createDataFrame([(1000 + i, odd[i % len(odd)]) for i in range(300)] + [(None, "no key")], "doc_id long, text string")
    given = docs.select("doc_id", "text").union(more)
    made = infilling.for_infilling(given, keep=["doc_id", "text"]).withColumn("again", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(made) == given.count() and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        key = "" if r.document.doc_id is None else r.document.doc_id
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == direct(key, r.document.text)
        assert r.again == (r.document.text or "")
    assert infilling.for_infilling(none).count() == 0


def test_cuts_do_not_depend_on_chunks_or_the_memo():
    dice = random.Random(3)
    shared = "".join(dice.choices("ab cdé. ", k=9000))
    texts = [shared[dice.randint(0, 4000) : dice.randint(4000, 9000)] + dice.choice(["", "x", " ", "é"]) + shared for _ in range(20)] + ["", "one"]
    given = Texts.of(texts)
    draws = [np.array([dice.randrange(1 << 32) for _ in texts]) for _ in range(2)]
    assert len(infilling.chunk_ends(given.data)) > 100
    memos = infilling.ChunkMemo(), infilling.ChunkMemo(most=500)
    whole, forgetful = (infilling.cut_texts(given, *draws, memo) for memo in memos)
    again = infilling.cut_texts(given, *draws, memos[0])
    assert sum(map(len, memos[0].known)) < len(given.data) / 5  # shared chunks are held once
    for i, text in enumerate(texts):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        low, high = sorted(int(d[i]) % (len(units) + 1) for d in draws)
        want = len(units), len("".join(units[:low])), len("".join(units[low:high]))
        assert all(tuple(int(part[i]) for part in got) == want for got in (whole, forgetful, again))


def test_query_gives_digests(spark, tmp_path):
    texts = ["Some words, and more.", None, "<P>", "é 1"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in infilling.run_infilling(spark, str(tmp_path)).collect():
        *parts, output = direct(r.doc_id, texts[r.doc_id])
        assert tuple(r) == (r.doc_id, *parts, sha(output), sha(texts[r.doc_id] or ""))
