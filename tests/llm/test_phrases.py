"""Phrase counts and ranks equal those of a plain count in Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from coinledger.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase int"
MIN_COUNT, TOP = 4, 40


def counted(rows, max_words=5):
    """Occurrences of each run of words, by language."""
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                found[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return found, totals


def ranked(rows):
    found, totals = counted(rows)
    out = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if a >= MIN_COUNT and len(p) > 1}
        inner = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and candidates[p] >= counts[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inner:
                score, cut = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:TOP]):
            out.append((lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["The", "red", "fox", "Ünder", "日本", "don't", "a", "a", "x-y"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " \r\n", "!", "\xa0"]
    made = [(i, "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 40))), rng.choice(["en", "fr", None, "und"]), 1, 2) for i in range(150)]
    odd = [(None, "the red fox " * 3, "en", 1, 2), (7, None, "en", 1, 2), (8, "", None, 1, 2), (9, " .\t", "de", 1, 2), (10, "a " * 30_000, "nl", 1, 2)]
    return made + made[:20] + odd


@pytest.mark.parametrize("filter_bits", [phrases.MAX_FILTER_BITS, 1 << 6])
def test_ranks_equal_brute_force(spark, rows, filter_bits):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = phrases.mine_phrases(docs, TOP, MIN_COUNT, max_filter_bits=filter_bits).collect()
    assert sorted(tuple(r)[:8] for r in found) == ranked(rows)
    texts = {(r[0], r[1]) for r in rows}
    for r in found:  # the example is a place where the phrase stands
        words = [re.split(r"[\s.,!]+", re.sub("[A-Z]", lambda m: m[0].lower(), t).replace("\xa0", "_").strip(" .,!\n\r\t")) for i, t in texts if i == r.example_doc and t]
        assert any(w[r.example_word : r.example_word + len(r.phrase.split(" "))] == r.phrase.replace("\xa0", "_").split(" ") for w in words)


def test_empty_tables_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], SCHEMA), TOP).count() == 0


def test_phrases_that_share_a_fingerprint_are_told_apart(rows, monkeypatch):
    import pyarrow as pa

    exact = phrases.run_hashes
    monkeypatch.setattr(phrases, "run_hashes", lambda *a: exact(*a) & np.uint64(3))
    words = phrases.Words(next(phrases.blocks(pa.array([r[1] for r in rows]))), np.zeros(len(rows), np.uint64))
    for n in (1, 3):
        first = words.runs(n)
        found = {words.text(w, n): times for w, times in phrases._phrases(words, first, words.fingerprints(first, n), n)}
        expected = Counter()
        for counts in counted([(r[0], r[1], "en") for r in rows])[0].values():
            expected.update({" ".join(p): a for p, a in counts.items() if len(p) == n})
        assert found == expected
