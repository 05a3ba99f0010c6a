"""Small made-up document rows for the tests, with NULLs, repeats, odd white space and long texts."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, failures string"


def odd_texts() -> list:
    rng = random.Random(7)
    vocabulary = [f"{a}{b}" for a in ("ta", "ri", "ópa", "Ku", "1") for b in ("", "lo", "ndé", "s.", "!?")]
    prose = [" ".join(rng.choices(vocabulary, k=n)) for n in (1, 2, 3, 7, 60, 400, 9000)]
    return [None, "", " ", "\n\n", "a", "a b", "A b\tc", *prose, prose[4], prose[4],
            "x y  z \n w\r\n\r\nq", "same line here\nsame line here\n other\nsame line here",
            "a b c a b c a b", "<|endoftext|> it's  they'll\x1fgo", "### $$$ | & <b>", "漢字 かな 漢字 かな 🙂 é ́x",
            "LOUD " * 60, "end space ", "  lead"]


def documents(spark, texts=None):
    texts = odd_texts() if texts is None else texts
    return spark.createDataFrame([(i, t, None, "s", "mine") for i, t in enumerate(texts)], SCHEMA)
