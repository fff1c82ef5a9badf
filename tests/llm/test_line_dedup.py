"""Repeated passages against a plain scan in rank order."""

import random
from itertools import groupby

from tilewise.llm.line_dedup import UNIT, repeated_passages, without_repeats


def brute(rows, least):
    first, lines, found = {}, set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        units, at = [], 0
        for line in (text or "").split("\n"):
            cut = [(at + m.start(), at + m.end(), m[0].lower().split()) for m in UNIT.finditer(line)]
            whole = tuple(w for *_, words in cut for w in words)
            for start, end, words in cut:
                if words:
                    owner = first.setdefault(tuple(words), (doc_id, start))
                    units.append((start, end, len(words), owner[0], owner != (doc_id, start), whole in lines))
            lines.add(whole)
            at += len(line) + 1
        gone = set()
        for repeated, run in groupby(range(len(units)), lambda k: units[k][4]):
            run = list(run)
            gone |= {k for k in run if repeated and (units[k][5] or sum(units[j][2] for j in run) >= least)}
        for k in sorted(gone):
            if k - 1 in gone:
                found[-1][2:4] = units[k][1], found[-1][3] + units[k][2]
            else:
                found.append([doc_id, *units[k][:4]])
    return sorted(tuple(r) for r in found)


def test_passages_equal_a_plain_scan(spark):
    rng = random.Random(8)
    pool = ["One two three.", "ONE two  three.", "Four é five!", "Six?", "...", "a b c d e f g h", ""]
    texts = [None, "", " \n", *["".join(rng.choice(pool) + rng.choice(["", " ", "\n", "\n\n"]) for _ in range(rng.randrange(12))) for _ in range(80)]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for least in (1, 9):
        assert sorted(tuple(r) for r in repeated_passages(docs, least).collect()) == brute(rows, least)


def test_cut_texts_keep_the_rest(spark):
    docs = spark.createDataFrame([(1, "Same words here. Own é part.", 5), (2, "New! Same words here.\nEnd", 6), (3, None, 7)], "doc_id long, text string, words int")
    out = without_repeats(docs, least_words=3)
    assert out.columns == docs.columns
    assert [r.text for r in sorted(out.collect())] == ["Same words here. Own é part.", "New!\nEnd", None]
    assert repeated_passages(docs.limit(0)).count() == 0


def test_short_lines_go_and_short_sentences_in_new_lines_stay(spark):
    rows = [(1, "Read more\nOne fact. I agree.\nShare. Print."), (2, "Read  more\nI agree. Another fact.\nshare. print.\nI agree."), (3, "I agree.\nPrint.\nread more")]
    out = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.text for r in sorted(out)] == [rows[0][1], "\nI agree. Another fact.\n\nI agree.", "\nPrint.\n"]


def test_rows_that_share_an_id_are_cut_by_their_own_text(spark):
    rows = [(1, "Shared line\nFirst text.", "a"), (1, "Unique stuff here", "b"), (1, "Unique stuff here", "b"), (2, "Shared line\nMore", "c"), (None, "Shared line", "d")]
    out = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, _cuts string"))
    assert out.columns == ["doc_id", "text", "_cuts"]
    assert sorted((r.text, r._cuts) for r in out.collect()) == [("\nMore", "c"), ("Shared line", "d"), ("Shared line\nFirst text.", "a"), ("Unique stuff here", "b"), ("Unique stuff here", "b")]
