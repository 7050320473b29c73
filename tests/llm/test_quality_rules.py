"""The rules' counts against plain Python ones on odd texts, and their verdicts on made-up clean and poor texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tripgrid.llm import quality_rules

_CHANCE = random.Random(5)
# Few different words, so that runs of three repeat and overlap.
TEXTS = [None, "", " \t\n", "a", "a b", "a b c", "a a a a a", " a b c a b c\x0b", "x#y *|<\n\n \nx\nx\r\nx", "é ü 漢字 #🙂", "the of " * 4000]
TEXTS += ["".join(_CHANCE.choices(["a", "b", "of", "#é", " ", "  ", "\n", "\t"], k=_CHANCE.randint(1, 400))) for _ in range(200)]
CLEAN = "\n".join(" ".join(f"{_CHANCE.choice(['the', 'of', 'and', 'in'])} word{_CHANCE.randrange(10**6)}" for _ in range(12)) + "." for _ in range(9))


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def docs(spark):
    # "words" and "lines" are also names that the rules use themselves.
    rows = [(i, text, "w", 1) for i, text in enumerate([*TEXTS, CLEAN, CLEAN + "\n" + CLEAN, CLEAN.replace(" ", "# "), CLEAN.upper()])]
    return spark.createDataFrame([*rows, rows[5], (None, "a b", "w", 1)], "doc_id bigint, text string, words string, lines int")


def test_counts_equal_plain_ones(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        expected = _counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.doc_id]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.base_failed and r.kept)


def test_clean_texts_stay_and_poor_ones_name_their_fault(docs):
    clean, twice, symbols, shouted = (r for r in quality_rules.judge(docs).where(f"doc_id >= {len(TEXTS)}").orderBy("doc_id").collect())
    assert clean.kept and clean.failed == []
    assert twice.base_failed and not twice.kept
    assert symbols.failed == ["symbols_per_word", "stop_word_share"] and shouted.failed == ["stop_word_share"]
    left = quality_rules.drop_poor_texts(docs)
    assert left.columns == docs.columns and [r.text for r in left.collect()] == [CLEAN]
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_thresholds_are_a_parameter(docs):
    strict = quality_rules.judge(docs, {"mean_word_chars": (0, 1)}).where(f"doc_id = {len(TEXTS)}").first()
    assert strict.failed == ["mean_word_chars"] and not strict.kept
    assert quality_rules.judge(docs, {}).where(f"doc_id = {len(TEXTS) + 3}").first().kept


def test_rules_need_no_python_and_no_shuffle(docs, spark):
    plan = quality_rules.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
