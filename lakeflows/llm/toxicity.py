"""Toxicity scores from a weighted lexicon.

Texts are folded first: capitals, letters of other scripts that look Latin, and digits
and signs written for letters become plain small letters, everything else a space.  An
Aho-Corasick automaton then finds all terms of the lexicon in one pass, whole words and
stems alike.  A term within an exception phrase, such as "trash can", does not count.
The score rests on the weights found, in all and for the length of the text.

Terms, weights and exceptions are learned from labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Small Cyrillic and Greek letters and the Latin ones they look like.
LOOKALIKES = dict(zip("авеіјкмнорстухѕ" + "αβεηικνορτυχ", "abeijkmhopctyxs" + "abenikvoptux"))
#: Digits and signs, and the letters they are written for.
SUBSTITUTES = dict(zip("013457@$!", "oieastasi"))
#: Characters that are not seen, such as a zero-width space or a soft hyphen.
INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff]")

#: Labelled texts to learn from at most, those of lowest hashed id.
SAMPLE_DOCUMENTS = 6_000
STEM_LETTERS = range(4, 11)
#: Least log-likelihood ratio of a term; 20 lets about one in 100,000 through by chance.
EVIDENCE = 20.0
#: A term must be so many times as frequent in toxic texts.
MIN_RATIO = 4
#: Clean texts that must have a phrase before it becomes an exception.
MIN_EXCEPTION_TEXTS = 5

_LETTER = re.compile(r"[^\W\d_]")


class _Folding(dict):
    """The folded form of each character code, worked out at its first use."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        low = char.lower()[0]
        if "ａ" <= low <= "ｚ":  # full-width letters
            low = chr(ord(low) - ord("ａ") + ord("a"))
        low = LOOKALIKES.get(low) or SUBSTITUTES.get(low) or low
        self[code] = folded = low if low.isalnum() else " "
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The folded text between two spaces, one character for each."""
    return f" {text.translate(_FOLDING)} "


@dataclass
class ToxicityModel:
    """What :func:`learn_toxicity` finds.

    ``terms`` maps folded terms to weights.  A term starts with a space, and one that
    ends with a space too is a whole word, else a stem.  ``exceptions`` are folded
    phrases between spaces.  ``slopes`` belong to the two figures of :meth:`evidence`.
    """

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    intercept: float = -2.0
    slopes: tuple[float, float] = (1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        """All terms, each with its letters, and all exceptions, each with the places where a term may start."""
        found = ahocorasick.Automaton()
        for term in self.terms:
            found.add_word(term, (len(term), term, ()))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None, [at for at, char in enumerate(phrase[:-1]) if char == " "]))
        if len(found):
            found.make_automaton()
        return found

    def matches(self, text: str, automaton: ahocorasick.Automaton) -> list[str]:
        """The terms found in ``text`` outside exceptions.

        Numbers are no words: a match needs a letter in the text as written.
        """
        if not len(automaton):
            return []
        found, spared = [], set()
        for last, (length, term, places) in automaton.iter(fold(text)):
            start = last + 1 - length
            spared.update(start + at for at in places)
            if term and _LETTER.search(text, start, last):
                found.append((start, term))
        return [term for start, term in found if start not in spared]

    def evidence(self, text: str, terms: Iterable[str]) -> tuple[float, float]:
        """Weight of the terms found: in all, and for every thousand characters; as logarithms."""
        total = sum(self.terms[term] for term in terms)
        return np.log1p(total), np.log1p(1000 * total / (len(text) + 100))

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + evidence @ np.array(self.slopes))))


def _forms(word: str) -> list[str]:
    """The word as a whole and its stems, as terms."""
    return [f" {word} ", *(" " + word[:n] for n in STEM_LETTERS if n <= len(word))]


def _log_likelihood(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How unlikely it is by chance that so many texts with a term are toxic, where ``share`` of all are."""
    both = toxic + clean
    found = 2 * (toxic * np.log(toxic / (share * both)) + clean * np.log(np.maximum(clean, 1e-9) / ((1 - share) * both)))
    return np.where(toxic > share * both, found, 0)


def _learn_terms(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Terms that are much more frequent in toxic texts, none the start of another.

    The weight is the logarithm of how many times as frequent, as a share of the words.
    """
    numbers: dict[str, int] = {}
    coded = [np.array([numbers.setdefault(word, len(numbers)) for word in fold(text).split()], np.int32) for text in texts]
    sizes, words = np.array([len(text) for text in coded]), np.concatenate(coded)
    owner = np.repeat(np.arange(len(texts)), sizes)
    pairs, counts = np.unique(owner * len(numbers) + words, return_counts=True)
    owner, words = np.divmod(pairs, len(numbers))
    share, ranked = toxic.mean(), []
    for letters in (None, *STEM_LETTERS):
        forms: dict[str, int] = {}
        form_of = np.array([_form_number(forms, word, letters) for word in numbers])[words]
        known = form_of >= 0
        if not known.any():
            continue
        pairs, at = np.unique(owner[known] * len(forms) + form_of[known], return_inverse=True)
        text, form = np.divmod(pairs, len(forms))
        rate = np.bincount(at, counts[known]) / sizes[text]
        n_toxic, n_clean = (np.bincount(form[side], minlength=len(forms)) for side in (toxic[text], ~toxic[text]))
        often = np.bincount(form, np.where(toxic[text], rate, 0)) / toxic.sum()
        # as if one clean text more had the term once in a thousand words
        seldom = (np.bincount(form, np.where(toxic[text], 0, rate)) + 0.001) / (~toxic).sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            found = _log_likelihood(n_toxic, n_clean, share)
        names = list(forms)
        for k in np.flatnonzero((found >= EVIDENCE) & (often > MIN_RATIO * seldom)):
            ranked.append((float(found[k]), len(names[k]), names[k], float(np.log(often[k] / seldom[k]))))
    chosen, starts = {}, set()
    for _, _, form, weight in sorted(ranked, reverse=True):
        stem = form.rstrip()
        own = {stem[:n] for n in range(STEM_LETTERS[0] + 1, len(stem) + 1)}
        if stem not in starts and not own & chosen.keys():
            chosen[form] = weight
            starts |= own
    return chosen


def _form_number(forms: dict[str, int], word: str, letters: int | None) -> int:
    """Number of the word's stem of so many letters, or of the whole word; -1 if it is too short."""
    if len(word) < (letters or STEM_LETTERS[0]):
        return -1
    return forms.setdefault(f" {word[:letters]}" if letters else f" {word} ", len(forms))


def _learn_exceptions(terms: dict[str, float], texts: list[str], toxic: np.ndarray) -> tuple[str, ...]:
    """Terms with the word before or after them that are the rule in clean texts and rare in toxic ones."""
    plain = ToxicityModel(terms)
    automaton = plain.automaton()
    counts = Counter(), Counter()
    for text, bad in zip(texts, toxic):
        if not plain.matches(text, automaton):
            continue
        words, phrases = fold(text).split(), set()
        for at, word in enumerate(words):
            if any(form in terms for form in _forms(word)):
                phrases |= {f" {' '.join(pair)} " for pair in (words[at - 1 : at + 1], words[at : at + 2]) if len(pair) == 2}
        counts[bool(bad)].update(phrases)
    return tuple(sorted(p for p, n in counts[0].items() if n >= MIN_EXCEPTION_TEXTS and counts[1][p] * 10 <= n))


def _fit_slopes(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, tuple[float, float]]:
    """Logistic regression by Newton's method, with a small penalty that keeps separable samples finite."""
    x = np.column_stack([np.ones(len(evidence)), evidence])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (toxic - p) - 0.1 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return float(weights[0]), (float(weights[1]), float(weights[2]))


def learn_toxicity(texts: list[str], toxic: list[bool]) -> ToxicityModel:
    """Learn terms, weights, exceptions and slopes from labelled texts.

    Without a toxic and a clean text there is nothing to tell apart: the lexicon is
    empty then and all scores are low.  Repeated texts count once.
    """
    labelled = dict(zip((INVISIBLE.sub("", text) for text in texts), toxic))
    texts, toxic = list(labelled), np.array(list(labelled.values()), bool)
    if not toxic.any() or toxic.all():
        return ToxicityModel({})
    terms = _learn_terms(texts, toxic)
    model = ToxicityModel(terms, _learn_exceptions(terms, texts, toxic))
    automaton = model.automaton()
    evidence = np.array([model.evidence(text, model.matches(text, automaton)) for text in texts])
    model.intercept, model.slopes = _fit_slopes(evidence, toxic)
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], list[bool]]:
    """Texts and toxic flags of up to ``documents`` labelled documents, those of lowest hashed id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with anything else are ignored).
    A document with both labels counts as toxic.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    rows = sorted(rows.collect(), key=lambda row: (row.doc_id, row.text))
    return [row.text for row in rows], [row.toxic == 1 for row in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``score`` (0 to 1) and ``terms``, the different terms found, in order.  A null or
    empty text has the score of one without any term.  Rows may repeat.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            evidence, found = [], []
            for value in batch.column("text"):
                text = INVISIBLE.sub("", value.as_py() or "")
                terms = model.matches(text, automaton)
                evidence.append(model.evidence(text, terms))
                found.append(sorted({term.strip() for term in terms}))
            scores = model.score(np.array(evidence).reshape(-1, 2))
            columns = [batch.column("doc_id"), pa.array(scores), pa.array(found, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "terms"])

    return docs.select("doc_id", "text").mapInArrow(judge, "doc_id long, score double, terms array<string>")
