import random

import pytest

SCHEMA = "doc_id long, text string, lang string, fingerprint string, cell int, keep boolean, n long, doc string"


def made_up_texts() -> list[tuple]:
    """Invented documents: plain ones, exact and near copies, shared lines, empty, null and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(2, 8)))
    line = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    rows = [(i, "\n".join(line(rng.randint(5, 20)) for _ in range(rng.randint(4, 9))), "en") for i in range(10, 60)]
    base = "\n".join(line(15) for _ in range(30))
    rows += [(i, base, "en") for i in range(100, 112)]
    rows += [(i, base.replace(" ", "  ", i % 3) + f" {word()}", "en") for i in range(112, 130)]
    rows += [(i, f"{line(12)}\n  SHARED notice here. \t\n{line(9)}\nshared Notice here.", None) for i in range(200, 214)]
    rows += [(300, None, None), (301, "", "en"), (302, None, "xx"), (303, " \t\n\n ", None), (304, "one", "en"), (305, "Zwei Wörter", "de")]
    rows += [(306, "Ünïcode «Wörter» 中文 текст  a b  double  spaces \n tail ", "de"), (307, line(30_000), "en"), (308, "a\n" * 5000, "en")]
    rows += [(None, base, "en"), (None, None, None), rows[3], rows[3], (-5, "<|endoftext|> it's 12 3,4 **bold** # | & x", "en")]
    return rows


@pytest.fixture(scope="session")
def texts():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The made-up documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(*r, "f", i % 3, i % 2 == 0, i, "d") for i, r in enumerate(texts)], SCHEMA).repartition(3).cache()
