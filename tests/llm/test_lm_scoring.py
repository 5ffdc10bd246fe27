import os

import numpy as np
import pytest

from ledgerlens.llm.lm_scoring import START, _losses, _tokenized, score_by_difference
from ledgerlens.llm.tokens import TextTokenizer
from tests.llm.frames import documents, prose

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_texts_like_the_trusted_ones_score_higher(spark):
    trusted = documents(spark, [prose(k, 80) for k in range(20)])
    other = ["".join(reversed(prose(k, 80))) for k in range(50, 70)]
    docs = [prose(k, 60) for k in range(100, 120)] + other + [None, "", "x", "é", prose(5, 30_000)]
    found = {r.doc_id: r for r in score_by_difference(documents(spark, docs, extra=True), trusted, PATH).collect()}
    assert len(found) == len(docs)
    assert min(found[k].score for k in range(20)) > max(found[k].score for k in range(20, 40))
    assert found[40].score == found[41].score == 0 and found[42].n_tokens == 1


def test_empty_tables(spark):
    assert score_by_difference(documents(spark, []), documents(spark, []), PATH).count() == 0


def test_other_scripts_are_told_apart(spark):
    """Russian and Chinese texts of the same form, one of each kind trusted. All are made up."""
    good = ["кошка спит дома", "今天天气很好"]
    bad = ["мышка ждёт поля", "明年价格更低"]
    found = {r.doc_id: r for r in score_by_difference(
        documents(spark, good + bad), documents(spark, good), PATH).collect()}
    whole = TextTokenizer(PATH).whole
    assert [found[k].n_tokens for k in range(4)] == [len(whole.encode(t, add_special_tokens=False).ids) for t in good + bad]
    assert min(found[0].score, found[1].score) > 0 > max(found[2].score, found[3].score)


@pytest.mark.parametrize("common_pairs", [0, 1, 1000])
def test_losses_worked_out_by_hand(spark, common_pairs):
    """Corpus "a b", "a c" and a repeated row; trusted "a b". Tokens: a 3, b 2, c 1."""
    docs = [(1, "a b"), (1, "a b"), (2, "A  c")]
    found = sorted(map(tuple, score_by_difference(
        documents(spark, docs), documents(spark, ["a b"]), PATH, common_pairs).collect()))
    a, b, c = 4 / 9, 3 / 9, 2 / 9
    start, after = (3 + a) / 4, {"b": (2 + 2 * b) / 5, "c": (1 + 2 * c) / 5}
    ta, tb, tc = (1 + 2 * a) / 4, (1 + 2 * b) / 4, 2 * c / 4
    trusted_start, trusted_after = (1 + ta) / 2, {"b": (1 + tb) / 2, "c": tc / 2}
    want = []
    for doc, word in ((1, "b"), (1, "b"), (2, "c")):
        loss = -np.log([start, after[word]]).mean()
        trusted_loss = -np.log([trusted_start, trusted_after[word]]).mean()
        want.append((doc, 2, loss, trusted_loss, loss - trusted_loss))
    assert np.allclose(found, want)


def test_probabilities_add_up(spark):
    """Over all tokens that the corpus has after one token, and the rest by their prior."""
    texts = documents(spark, ["x x", "x y", "y x", "y y", "x y"])
    losses = {r.pair: r for r in _losses(_tokenized(texts, PATH), _tokenized(documents(spark, ["x y"]), PATH)).collect()}
    after = [[r for p, r in losses.items() if p % 2 ** 32 >> 16 == t] for t in {p % 2 ** 32 >> 16 for p in losses}]
    assert len(after) == 3 and any(p % 2 ** 32 >> 16 == START for p in losses)
    for name in ("loss", "trusted_loss"):
        assert np.allclose([sum(np.exp(-r[name]) for r in rows) for rows in after], 1)
