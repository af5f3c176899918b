"""Periodic runs against a search that tries every period."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartlens.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_period(words, periods, least_words):
    runs = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(least_words, periods * q):
                runs.setdefault((start, length), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in runs.items())


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.integers(1, 9)), max_size=6),
    st.sampled_from([3, 4, 5]),
    st.sampled_from([3, 6, 9]),
)
def test_equals_trying_every_period(parts, periods, least_words):
    words = [word for part, times in parts for word in part * times]
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    words = [numbers[word] for word in words]
    assert find_runs(np.array(words, np.int64), periods, least_words) == every_period(words, periods, least_words)


def test_texts_are_searched_one_by_one(spark):
    texts = ["go " * 4 + "go", "go", "a b c\td\n" + "x Y " * 5 + "x end", None, "", " \n ", "no no NO no no no", "la " * 200_000]
    rows = [(i, t, "extra") for i, t in enumerate([*texts, "go"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in periodic_runs(docs).collect()}
    assert found == {
        0: ([], "go go go go go"),
        1: ([], "go"),
        2: ([(4, 11, 2)], "a b c d x Y end"),
        3: ([], ""),
        4: ([], ""),
        5: ([], ""),
        6: ([], "no no NO no no no"),
        7: ([(0, 200_000, 1)], "la"),
        8: ([], "go"),
    }
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert tuple(digests[2])[1:6] == (1, 4, 11, 2, 5500) and tuple(digests[3])[1:6] == (0, None, None, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0
