"""The stages of the corpus pipeline on small rows made for the tests."""

from __future__ import annotations

import itertools

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def made_text(words, lines: int) -> str:
    """Lines of eight numbered words each."""
    return "\n".join(" ".join(itertools.islice(words, 8)) for _ in range(lines))


def test_exact_copies_leave_no_scraps(spark):
    words = map("w{}".format, itertools.count())
    texts = [made_text(words, n) for n in (1, 2, 7, 12, 20)]
    rows = [(i, t, len(t)) for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()
    assert sorted(map(tuple, left)) == rows[: len(texts)]


def test_documents_without_an_id_stay_unless_they_repeat_another(spark):
    words = map("w{}".format, itertools.count())
    a, b, c, d = (made_text(words, 9) for _ in range(4))
    rows = [(None, a), (7, b), (None, b), (None, c), (None, c), (3, d), (2, d)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA)
    left = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert {(r.doc_id, r.text) for r in left} == {(None, a), (7, b), (None, c), (2, d)}
    assert len(left) == 4


def test_other_columns_keep_their_values_and_odd_texts_have_a_place(spark):
    """Columns named like those that the operators add; sentences made up for the test."""
    names = ["n_words", "row_id", "kept", "removed_lines", "base_failed", "component_id", "row"]
    good = [
        "The river runs past an old mill, and people walk there in the evening. When rain has\n"
        "fallen for a week, water stands on the lower path, so most of them take the road over\n"
        "the hill instead. From the top you can see three villages, a church with a green roof,\n"
        "and on clear days the sea. My aunt kept bees up there until she was ninety.",
        "Bread needs only flour, water, salt and time. Mix them with your hands, cover the bowl\n"
        "and leave it on a warm shelf while you sleep. By morning the dough will have doubled.\n"
        "Fold it twice, let it rest for an hour, then bake it in a very hot oven. It is done if\n"
        "the crust sounds hollow when you knock on it. Wait before you cut the first slice.",
    ]
    texts = [*good, None, "", good[0]]
    rows = [(i, text, len(text or ""), *["mine"] * len(names)) for i, text in enumerate(texts)]
    schema = SCHEMA + "".join(f", {name} string" for name in names)
    docs = spark.createDataFrame(rows, schema)
    good_rows = [rows[0], rows[1], rows[4]]

    def after(stage, table=docs):
        out = stage(spark, table, "")
        assert out.columns == docs.columns
        return sorted(map(tuple, out.collect()), key=lambda row: row[0])

    assert after(corpus_pipeline.keep_good_texts) == good_rows
    assert after(corpus_pipeline.drop_repeated_passages) == rows[:4]
    assert after(corpus_pipeline.keep_one_of_similar) == rows[:3]
    for _, stage in corpus_pipeline.STAGES[:3]:
        assert after(stage, docs.where("doc_id < 0")) == []
