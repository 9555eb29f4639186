"""Toxicity by a weighted finite-state grammar over clauses.

Insult stems are learned from labelled documents: beginnings of words that are far more
common in toxic ones. The grammar reads a clause word by word. Small transducers follow
whether somebody is addressed, whether the statement is negated and whether it reports
what somebody else said; composed, they are one machine that gives every insult or threat
the kind of statement it stands in. A document's evidence is the learned weight of its
insults by kind, and a logistic model turns the evidence into a score. Clauses without
an insult or threat are never read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyard.llm.words import mix, text_groups, word_hashes

_WORD = re.compile(r"[^\W_]+")
_CLAUSE_END = re.compile(r"[.,;:!?\n]")

# Function words of English, French, German and Spanish that decide how a clause is meant.
TARGETS = frozenset("you your yourself he she they them him her tu toi vous ton votre du dich dir ihr sie euch tú ti usted ustedes vosotros".split())
NEGATIONS = frozenset("not no never nobody isn aren wasn don ne pas jamais aucun nicht kein keine nie niemals nunca ningún tampoco".split())
REPORTS = frozenset("said says wrote writes called quoted reportedly allegedly dit écrit disait sagte schrieb nannte angeblich dijo escribió llamó".split())
THREATS = frozenset("kill murder stab shoot strangle tuer tuerai égorger töten umbringen erschießen matar mataré asesinar".split())

#: What each transducer does on a tag it knows: from state to state. Other tags leave it as it is.
ADDRESS = {(0, "target"): 1}
NEGATION = {(0, "negation"): 1, (1, "negation"): 0}
REPORT = {(0, "report"): 1}
KINDS = ("plain", "addressed", "negated", "reported", "threat")

#: A stem has so many letters, is in so many toxic training documents and in that share of them, and is exp(LEAST_ODDS) times as common there.
STEM_LETTERS = range(3, 11)
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_ODDS, MOST_STEMS = 4, 0.01, 2.5, 5000


def compose(*machines: dict) -> dict:
    """One transition table over tuples of states for machines that read the same tags."""
    tags = {tag for m in machines for _, tag in m}
    table, todo = {}, [(0,) * len(machines)]
    while todo:
        state = todo.pop()
        for tag in tags:
            if (state, tag) not in table:
                table[state, tag] = tuple(m.get((s, tag), s) for m, s in zip(machines, state, strict=True))
                todo.append(table[state, tag])
    return table


_MACHINE = compose(ADDRESS, NEGATION, REPORT)


def _tag(word: str) -> str | None:
    return ("target" if word in TARGETS else "negation" if word in NEGATIONS else "report" if word in REPORTS else None)


@dataclass(frozen=True)
class Grammar:
    """Weights of insult stems, and of the evidence by kind, the length and the constant."""

    stems: dict[str, float]
    weights: tuple[float, ...]

    def finder(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for stem, weight in self.stems.items():
            found.add_word(stem, (stem, weight))
        for word in THREATS:
            found.add_word(word, found.get(word, (word, 0.0)))
        found.make_automaton()
        return found


def evidence(text: str | None, finder: ahocorasick.Automaton) -> list[float]:
    """Summed weight of the distinct insults and threats of a text by kind of clause, and log of its length."""
    text = (text or "").lower()
    best: dict[str, tuple[float, int]] = {}
    clause_end = -1
    for last, (stem, _) in finder.iter(text):
        start = last - len(stem) + 1
        if last < clause_end or start and (text[start - 1].isalnum()):
            continue
        begin = max(text.rfind(c, max(0, clause_end), start) for c in ".,;:!?\n") + 1
        begin = max(begin, clause_end, 0)
        stop = _CLAUSE_END.search(text, last)
        clause_end = stop.end() if stop else len(text)
        _read(text[begin:clause_end], finder, best)
    out = [0.0] * len(KINDS)
    for weight, kind in best.values():
        out[kind] += weight
    return [*out, float(np.log1p(len(text) / 1000))]


def _read(clause: str, finder: ahocorasick.Automaton, best: dict[str, tuple[float, int]]) -> None:
    state = (0, 0, 0)
    for word in _WORD.findall(clause):
        if tag := _tag(word):
            state = _MACHINE[state, tag]
            continue
        addressed, negated, reported = state
        if word in THREATS:
            if addressed and not negated and not reported:
                best[word] = (1.0, 4)
            continue
        known = word[: STEM_LETTERS[-1]]
        while len(known) >= STEM_LETTERS[0] and not (known in finder and finder.get(known)[1]):
            known = known[:-1]
        if len(known) >= STEM_LETTERS[0]:
            kind = 3 if reported else 2 if negated else 1 if addressed else 0
            weight = finder.get(known)[1]
            if known not in best or kind < best[known][1]:
                best[known] = (weight, kind)


def is_held_out(doc_id: Column) -> Column:
    """The third of all documents that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_grammar(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> Grammar:
    """Learn from at most `sample` toxic and `sample` other labelled documents, chosen by a hash of their id.

    Copies would make chance words look telling, so one document of those that share their
    smallest word hash counts. Without both kinds of label there is nothing to find.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    chosen = [usable.where(F.col("label") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for y in (0, 1)]
    rows = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("label", "text"))

    def families(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in text_groups(batch["text"].tolist()):
                some = batch.iloc[part]
                words, bounds = word_hashes(some["text"].tolist())
                least = [int(mix(words[a:b]).min()) if b > a else 0 for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield some.assign(family=np.array(least, dtype=np.uint64).view(np.int64))

    kept = (rows.mapInPandas(families, "label int, text string, family long")
            .groupBy("family", "label").agg(F.min("text").alias("text")).select("label", "text").checkpoint())
    totals = dict(kept.groupBy("label").count().collect())
    if len(totals) < 2:
        return Grammar({}, (0.0,) * (len(KINDS) + 1) + (-3.0,))

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                words = set(_WORD.findall((text or "").lower()))
                counts[label].update({w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
            if sum(map(len, counts)) > 500_000:
                yield from _counted(counts)
                counts = (Counter(), Counter())
        yield from _counted(counts)

    odds = (F.log((F.col("toxic") + 0.1) / (totals[1] + 1)) - F.log((F.col("clean") + 0.5) / (totals[0] + 1)))
    found = (kept.mapInPandas(beginnings, "stem string, clean long, toxic long")
             .groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * totals[1])).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
             .orderBy(F.desc(F.col("toxic") * F.col("odds")), F.desc(F.length("stem")), "stem").limit(MOST_STEMS))
    stems: dict[str, float] = {}
    for stem, weight in found.select("stem", "odds").toLocalIterator():
        inner = any(stem[:n] in stems for n in STEM_LETTERS)
        if not inner and not any(s.startswith(stem) for s in stems):
            stems[stem] = weight
    plain = Grammar(stems, ())
    seen = kept.mapInPandas(_evidence_of(plain, ["label"]), "label int, evidence array<double>").toPandas()
    return Grammar(stems, _logistic(np.array(seen["evidence"].tolist()), seen["label"].to_numpy()))


def _counted(counts: tuple[Counter, Counter]) -> Iterator[pd.DataFrame]:
    clean, toxic = counts
    stems = list(toxic.keys() | clean.keys())
    yield pd.DataFrame({"stem": stems, "clean": [clean[s] for s in stems], "toxic": [toxic[s] for s in stems]})


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic weights by Newton steps, held near a first guess that few examples can't move far."""
    guess = np.array([1.0, 1.2, 0.5, 0.3, 2.0, 0.0, -4.0])
    x = np.hstack([x, np.ones((len(x), 1))])
    w, hold = guess.copy(), np.array([1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), x.T @ (y - p) - hold * (w - guess))
        w += step * min(1.0, 2 / max(1e-9, float(np.abs(step).max())))
    return tuple(float(v) for v in w)


def _evidence_of(grammar: Grammar, keep: list[str]):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = grammar.finder()
        for batch in batches:
            yield batch[keep].assign(evidence=[evidence(t, finder) for t in batch["text"]])

    return read


def score_texts(docs: DataFrame, grammar: Grammar, threshold: float = 0.7) -> DataFrame:
    """docs with `score` (0 to 1, higher: more likely toxic) and `predicted` (1 from the threshold on).

    Only the text is read. NULL and empty texts hold no evidence and get the low score of
    a text without any.
    """
    weights = np.array(grammar.weights)
    whole = docs.withColumn("__row", F.struct(*docs.columns)).select("__row", F.col("text").cast("string").alias("text"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = grammar.finder()
        for batch in batches:
            x = np.array([[*evidence(t, finder), 1.0] for t in batch["text"]]).reshape(len(batch), len(weights))
            score = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield batch[["__row"]].assign(score=score, predicted=(score >= threshold).astype(int))

    kind = whole.schema["__row"].dataType.simpleString()
    out = whole.mapInPandas(scored, f"__row {kind}, score double, predicted int")
    return out.select("__row.*", "score", "predicted")
