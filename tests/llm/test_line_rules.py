import random
import re
from collections import Counter

from geomart.llm import line_rules
from llm.documents import COLUMNS, odd_documents


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_counts(spark):
    rng = random.Random(2)
    rows = odd_documents()
    for i in range(30):
        rows.append((500 + i, "".join(rng.choice("ab# \n|\té") for _ in range(rng.randint(1, 120))), None, None, None, None))
    found = line_rules.measures(spark.createDataFrame(rows, COLUMNS)).collect()
    got = sorted((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert got == sorted((r[0], *plain_measures(r[1])) for r in rows)


def test_lines_that_many_documents_of_a_host_share_go(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(60)) for i in range(12)]
    rows = [(i, f"{text}\nSubscribe  NOW\nsubscribe now", None, "a", None, None) for i, text in enumerate(own)]
    rows += [(20 + i, f"one{i}\n" + "all rights are reserved by us " * 12, None, "b", None, None) for i in range(12)]
    rows += [(40, own[0] + "\nsubscribe now", None, "c", None, None), (41, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, COLUMNS)
    limits = {"most_documents": 10, "most_repeated": 100}
    kept = {r.doc_id: r.kept for r in line_rules.judge(docs, **limits).collect()}
    assert kept == {**{i: True for i in range(12)}, **{20 + i: False for i in range(12)}, 40: True, 41: False}
    texts = {r.doc_id: r.text for r in line_rules.clean(docs, **limits).collect()}
    assert texts == {**dict(enumerate(own)), 40: own[0] + "\nsubscribe now"}


def test_empty_table(spark):
    assert line_rules.judge(spark.createDataFrame([], COLUMNS)).count() == 0
