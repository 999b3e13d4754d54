"""Quality rules by weak supervision: each votes or abstains, none decides.

A rule looks at one trait of a text and calls it good, bad, or neither.
Expectation-maximisation over all documents learns how often each rule is
right about good and about bad texts, without labels, from how the rules
agree. A document is kept if, given its votes, it is more likely good.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leaselake.llm.texts import SPACED, SpanHasher, annotate, free_name, groups, map_arrow, mix, owners, utf8, windows, word_spans

TRAITS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_capitals", "n_letters", "n_bare_words", "n_shouts", "n_echoes", "n_marks",
)
FIELDS = StructType([StructField(n, LongType()) for n in TRAITS])

_EACH = np.uint64(0x9E3779B97F4A7C15)


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


SYMBOLS, CAPITALS = _flags(b"#*$%&|<>"), _flags(bytes(range(65, 91)))
LETTERS = _flags(bytes([*range(65, 91), *range(97, 123), *range(0xC0, 0x100)]))  # a lead byte stands for a letter
CONTINUED = _flags(bytes(range(0x80, 0xC0)))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` that occur twice or more, and those of them that
    are not the first of their kind."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[np.append(same, False) | np.append(False, same)] if len(keys) else order, order[1:][same]


def _traits(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``TRAITS`` of each document; the bytes of all are in ``data``."""
    n = len(offsets) - 1

    def total(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[offsets])

    in_word = SPACED[data] != 0
    starts, ends, before = word_spans(in_word, offsets)
    owner, hashed = owners(before), SpanHasher(data)
    words = hashed(starts, ends)

    line_starts, line_ends, lines_before = word_spans(data != 10, offsets)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_owner = owners(lines_before)[full]
    lines = hashed(line_starts[full], line_ends[full])
    _, again = _repeated(mix(lines + line_owner.astype(np.uint64) * _EACH))

    triples = windows(words, 3)
    whole = np.flatnonzero(owner[: len(triples)] == owner[2:]) if len(triples) else np.zeros(0, np.int64)
    twice, _ = _repeated(mix(triples[whole] + owner[whole].astype(np.uint64) * _EACH))
    covered = np.zeros(len(words) + 2, bool)
    for k in range(3):
        covered[whole[twice] + k] = True

    letters = LETTERS[data]
    has_letter = np.append(0, np.cumsum(letters))
    echo = np.flatnonzero((words[1:] == words[:-1]) & (owner[1:] == owner[:-1])) + 1
    return [
        np.diff(before),
        total(in_word & ~CONTINUED[data]),
        total(SYMBOLS[data]),
        np.bincount(line_owner[again], minlength=n),
        np.bincount(owner[covered[: len(words)]], minlength=n),
        np.bincount(line_owner, minlength=n),
        total(CAPITALS[data]),
        total(letters),
        np.bincount(owner[has_letter[ends] == has_letter[starts]], minlength=n),
        total(data == ord("!")),
        np.bincount(owner[echo], minlength=n),
        total(in_word & ~letters & ~CONTINUED[data]),
    ]


def measure_traits(docs: DataFrame, keep: Sequence[str], into: str, text_col: str = "text") -> DataFrame:
    """The columns ``keep`` and a struct ``into`` of the ``TRAITS`` of each
    whole text. A null or empty text has 0 of everything."""

    def measure(texts: pa.Array) -> list[pa.Array]:
        parts = [_traits(data, offsets) for _, _, data, offsets in groups(*utf8(texts))]
        return [pa.array(np.concatenate([p[i] for p in parts]) if parts else [], pa.int64()) for i in range(len(TRAITS))]

    return annotate(docs, text_col, measure, FIELDS, keep, into)


@dataclass(frozen=True)
class Rule:
    """Votes by ``part`` as a share of ``whole``: good up to ``good``, bad
    from ``bad`` on, and no vote between them or where ``whole`` is 0."""

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self, traits: str) -> Column:
        """1 for good, 2 for bad, 0 for neither."""
        share = F.try_divide(F.col(f"{traits}.{self.part}").cast("double"), F.col(f"{traits}.{self.whole}"))
        return F.when(share >= self.bad, 2).when(share <= self.good, 1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.03, 0.1),
    Rule("marks and digits", "n_marks", "word_chars", 0.1, 0.25),
    Rule("capitals", "n_capitals", "n_letters", 0.15, 0.4),
    Rule("repeated phrases", "n_repeat_words", "n_words", 0.1, 0.3),
    Rule("repeated lines", "n_dup_lines", "n_lines", 0.2, 0.5),
    Rule("words without letters", "n_bare_words", "n_words", 0.05, 0.2),
    Rule("exclamations", "n_shouts", "n_words", 0.03, 0.2),
    Rule("echoed words", "n_echoes", "n_words", 0.03, 0.15),
    Rule("very long words", "word_chars", "n_words", 10.0, 14.0),
)


@dataclass(frozen=True)
class VoteModel:
    """Log odds that a text is good: ``prior``, plus for each rule a weight
    for a good and one for a bad vote."""

    prior: float
    weights: tuple[tuple[float, float], ...]

    def log_odds(self, votes: Sequence[Column]) -> Column:
        terms = [F.when(v == 1, good).when(v == 2, bad).otherwise(0.0) for v, (good, bad) in zip(votes, self.weights)]
        return reduce(lambda a, b: a + b, terms, F.lit(self.prior))


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200, false_alarms: float = 0.02) -> VoteModel:
    """Expectation-maximisation over distinct rows of votes and their counts.

    The rules' limits are set so that they rarely call a good text bad: at
    most a share of ``false_alarms``. Without that bound, a common fault that
    several rules see alike could pass for a trait of good texts.
    Each rule's accuracy starts at, and is drawn towards, a good vote for 95
    of 100 good texts and a bad vote for 30 of 100 bad ones, as if seen on
    10 texts of each kind; so a rule that never votes, or no text at all,
    leaves its weights there.
    """
    drawn = np.array([[9.5, 0.5], [7.0, 3.0]])  # votes good, bad; on good texts, on bad ones
    accuracy = np.repeat((drawn / 10)[:, None], votes.shape[1], 1)
    prior = np.array([0.8, 0.2])
    cast = np.stack([votes == 1, votes == 2], -1).astype(float)
    for _ in range(rounds):
        joint = np.log(prior) + np.einsum("nrv,krv->nk", cast, np.log(accuracy))
        share = np.exp(joint - joint.max(1, keepdims=True))
        share = share / share.sum(1, keepdims=True) * counts[:, None]
        prior = (share.sum(0) + [8, 2]) / (counts.sum() + 10)
        accuracy = np.einsum("nk,nrv->krv", share, cast) + drawn[:, None]
        accuracy /= accuracy.sum(-1, keepdims=True)
        accuracy[0, :, 1] = np.minimum(accuracy[0, :, 1], false_alarms)
        accuracy[0, :, 0] = 1 - accuracy[0, :, 1]
    good, bad = np.log(accuracy)
    return VoteModel(float(np.log(prior[0] / prior[1])), tuple(map(tuple, (good - bad).tolist())))


def fit_rules(measured: DataFrame, traits: str, rules: Sequence[Rule] = RULES) -> VoteModel:
    """Learn from the votes on every row. One task sees the distinct rows of
    votes, at most three to the power of the rules; the model comes back."""
    names = [f"vote{i}" for i in range(len(rules))]
    votes = measured.select(*[r.vote(traits).alias(n) for n, r in zip(names, rules)]).groupBy(*names).count()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([c.to_numpy() for c in batch.columns], 1) for batch in batches if batch.num_rows]
        if rows:
            table = np.concatenate(rows)
            model = fit_votes(table[:, :-1], table[:, -1])
            yield pa.RecordBatch.from_pydict({"prior": [model.prior], "weights": [list(map(list, model.weights))]})

    model = map_arrow(votes.coalesce(1), run, "prior double, weights array<array<double>>").first()
    if model is None:  # no documents
        return fit_votes(np.zeros((0, len(rules)), np.int64), np.zeros(0, np.int64))
    return VoteModel(model.prior, tuple(map(tuple, model.weights)))


def base_failed(traits: str) -> Column:
    """Too short (under 50 words), or over half its words in repeated phrases."""
    n = F.col(f"{traits}.n_words")
    return (n < 50) | (F.col(f"{traits}.n_repeat_words") * 100 > n * 50)


def kept(model: VoteModel, traits: str, rules: Sequence[Rule] = RULES) -> Column:
    return ~base_failed(traits) & (model.log_odds([r.vote(traits) for r in rules]) >= 0)


def judge_quality(docs: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col``, five traits, ``base_failed``, ``kept`` and
    ``quality_log_odds`` for each row of ``docs``. The traits are measured
    once and kept in ``folder``. Repeated rows and null ids each have a row;
    other columns are ignored."""
    into = free_name([id_col], "traits")
    measure_traits(docs, [id_col], into).write.parquet(f"{folder}/traits")
    measured = docs.sparkSession.read.parquet(f"{folder}/traits")
    model = fit_rules(measured, into)
    return measured.select(
        id_col, *[F.col(f"{into}.{n}") for n in TRAITS[:5]], base_failed(into).alias("base_failed"), kept(model, into).alias("kept"),
        model.log_odds([r.vote(into) for r in RULES]).alias("quality_log_odds"),
    )


def keep_good(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    into = free_name(docs.columns, "traits")
    measure_traits(docs, [], into).write.parquet(f"{folder}/traits")
    model = fit_rules(docs.sparkSession.read.parquet(f"{folder}/traits"), into)
    return measure_traits(docs, docs.columns, into).where(kept(model, into)).drop(into)
