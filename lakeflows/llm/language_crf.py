"""Language identification by a linear-chain conditional random field over words.

Texts may switch language from word to word.  Each word is scored by its affixes, its
letter n-grams and itself (the learned lexicon), neighbouring words by learned
transitions, and forward-backward turns both into a probability of each language for
each word.  The text's language is the one with the highest mean over its words.

Training needs only texts with one language each: pieces of texts in different
languages are strung together, which gives code-switched text with known labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeflows.llm.text_hashing import ASCII_LOWER, IS_SPACE, mixed, prefix_hashes, span_hashes, text_slices, word_spans

UNDETERMINED = "und"
FEATURE_BITS = 17
#: Words handled side by side with those of other texts; a longer text is a row of such chains, and
#: messages pass from one to the next.
CHAIN_WORDS = 64
AFFIX_BYTES = 4


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers: one for each byte (0 at white space) and three for each word.

    The byte features are windows of three bytes, reaching one byte past the word.  The
    word features are its first bytes, its last bytes and the whole word.  Returns them
    with the start of each word and the number of words before each text.
    """
    data = ASCII_LOWER[data]
    # two-byte capitals such as A with accents
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[after] += np.where((data[after] >= 0x80) & (data[after] <= 0x9E), 32, 0).astype(np.uint8)
    starts, ends, before = word_spans(data, offsets)
    space = IS_SPACE[data]
    padded = np.concatenate([[0], np.where(space, 0, data), [0]]).astype(np.uint32)
    grams = padded[:-2] << np.uint32(16) | padded[1:-1] << np.uint32(8) | padded[2:]
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)
    grams[space] = 0
    sums = prefix_hashes(data)
    parts = ((starts, np.minimum(ends, starts + AFFIX_BYTES)), (np.maximum(starts, ends - AFFIX_BYTES), ends), (starts, ends))
    words = [mixed(span_hashes(sums, a, b) + np.uint64(k)) >> np.uint64(64 - FEATURE_BITS) for k, (a, b) in enumerate(parts)]
    return grams.astype(np.int64), np.stack(words, 1).astype(np.int64) if len(starts) else np.zeros((0, 3), np.int64), starts, before


def forward_backward(scores: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Probabilities of labels, and the messages that give those of label pairs.

    ``scores`` is (steps, chains, labels).  All chains move one word at a time together.
    """
    local = np.exp(scores - scores.max(2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(local), np.empty_like(local)
    forward[0] = local[0] / local[0].sum(1, keepdims=True)
    backward[-1] = 1
    for t in range(1, len(local)):
        step = (forward[t - 1] @ move) * local[t]
        forward[t] = step / step.sum(1, keepdims=True)
    for t in range(len(local) - 2, -1, -1):
        step = (backward[t + 1] * local[t + 1]) @ move.T
        backward[t] = step / step.sum(1, keepdims=True)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    return both, (forward[:-1], backward[1:] * local[1:], move)


def pair_totals(forward: np.ndarray, ahead: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Expected number of each label pair."""
    norm = np.einsum("tci,ij,tcj->tc", forward, move, ahead, optimize=True)
    return np.einsum("tci,tcj->ij", forward / norm[:, :, None], ahead, optimize=True) * move


@dataclass
class LanguageModel:
    """Learned weights: ``features`` (feature, language) and ``transitions``."""

    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each language for each word, and the number of words before each text."""
        grams, words, starts, before = _features(data, offsets)
        n = len(starts)
        if not n:
            return np.zeros((0, len(self.languages)), np.float32), before
        scores = np.add.reduceat(self.features[grams], starts, axis=0)
        for k in range(words.shape[1]):
            scores += self.features[words[:, k]]
        # lay chains side by side; steps past the end of a chain have no scores
        counts = np.diff(before)
        chains = -(-counts // CHAIN_WORDS)
        first_chain = np.cumsum(chains) - chains
        place = np.arange(n) - np.repeat(before[:-1], counts)
        chain = np.repeat(first_chain, counts) + place // CHAIN_WORDS
        grid = np.zeros((CHAIN_WORDS, int(chains.sum()), len(self.languages)), np.float32)
        grid[place % CHAIN_WORDS, chain] = scores
        lengths = np.bincount(chain, minlength=grid.shape[1])
        return _posteriors(grid, lengths, chains, self.transitions.astype(np.float32))[place % CHAIN_WORDS, chain], before


def _posteriors(scores: np.ndarray, lengths: np.ndarray, chains: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward-backward over whole texts, cut into chains that are handled side by side.

    ``scores`` is (steps, chains, labels), ``lengths`` has the words of each chain and
    ``chains`` the number of chains of each text.
    """
    order = np.argsort(-lengths, kind="stable")  # longest first, so that ended chains drop out
    active = [int(np.searchsorted(-lengths[order], -t)) for t in range(len(scores))]
    local = np.exp(scores - scores.max(2, keepdims=True))[:, order]
    move = np.exp(transitions)
    entry, leave = _carried_messages(local, active, move, np.argsort(order), chains)
    forward, backward = local.copy(), np.ones_like(local)
    forward[0] = entry[order]
    backward[lengths[order] - 1, np.arange(len(order))] = leave[order]
    for t in range(len(local) - 1, 0, -1):
        m = active[t]
        step = (backward[t, :m] * local[t, :m]) @ move.T
        backward[t - 1, :m] = step / step.sum(1, keepdims=True)
    for t in range(1, len(local)):
        m = active[t]
        forward[t, :m] = ((forward[t - 1, :m] / forward[t - 1, :m].sum(1, keepdims=True)) @ move) * local[t, :m]
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    out = np.empty_like(both)
    out[:, order] = both
    return out


def _carried_messages(
    local: np.ndarray, active: list[int], move: np.ndarray, place: np.ndarray, chains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Forward message at the first word of each chain, and backward message at its last.

    The chains of a text are linked through the product of each one's steps.  ``place``
    tells where in ``local`` a chain lies.
    """
    count, labels = len(place), local.shape[2]
    entry, leave = local[0][place], np.ones((count, labels), local.dtype)
    if not len(chains) or chains.max() < 2:
        return entry, leave
    through = np.broadcast_to(np.eye(labels, dtype=local.dtype), (count, labels, labels)).copy()
    for t in range(1, len(local)):
        m = active[t]
        step = (through[:m] @ move) * local[t, :m, None]
        through[:m] = step / step.sum((1, 2), keepdims=True)
    through, own = through[place], entry.copy()
    first = np.cumsum(chains) - chains
    for number in range(1, int(chains.max())):
        at = first[chains > number] + number
        step = (np.einsum("ci,cij->cj", entry[at - 1], through[at - 1]) @ move) * own[at]
        entry[at] = step / step.sum(1, keepdims=True)
    for number in range(int(chains.max()) - 1, 0, -1):
        at = first[chains > number] + number
        step = (np.einsum("cij,cj->ci", through[at], leave[at]) * own[at]) @ move.T
        leave[at - 1] = step / step.sum(1, keepdims=True)
    return entry, leave


def train_language_model(texts: list[str], labels: list[str], epochs: int = 4, seed: int = 5) -> LanguageModel:
    """Fit the field on texts of one language each.

    Segments of about 12 words are drawn in random order and strung into chains, so
    most chains switch languages several times.  Weights follow the gradient of the
    log-likelihood with a step size per weight.  Without a text there is no language to
    learn, and every text is undetermined.
    """
    if not texts:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((0, 0)))
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    data = pa.array(texts, pa.string())
    grams, words, lengths, targets, segments = [], [], [], [], []
    done = 0
    for first, end, raw, offsets in text_slices(data):
        g, w, starts, before = _features(raw, offsets)
        ends = np.append(starts[1:], len(raw))
        lengths.append(ends - starts)
        grams.append(g[starts[0] :] if len(starts) else g[:0])
        words.append(w)
        counts = np.diff(before)
        targets.append(np.repeat([languages.index(x) for x in labels[first:end]], counts))
        cuts = rng.random(len(w)) < 1 / 12
        cuts[before[:-1][counts > 0]] = True
        segments.append(np.flatnonzero(cuts) + done)
        done += len(w)
    grams, words, lengths, targets, segments = (np.concatenate(x) for x in (grams, words, lengths, targets, segments))
    begins = np.cumsum(lengths) - lengths
    size, k = 1 << FEATURE_BITS, len(languages)
    features, squares = np.zeros((size, k)), np.full((size, k), 1e-3)
    transitions = np.zeros((k, k))
    sizes = np.diff(np.append(segments, done))
    for _ in range(epochs):
        shuffled = rng.permutation(len(segments))
        counts = sizes[shuffled]
        order = np.repeat(segments[shuffled] - (np.cumsum(counts) - counts), counts) + np.arange(done)
        order = order[: done // CHAIN_WORDS * CHAIN_WORDS].reshape(-1, CHAIN_WORDS)
        for cut in range(0, len(order), 128):
            batch = order[cut : cut + 128].T.ravel()  # step by step, chains side by side
            n = lengths[batch]
            own = np.cumsum(n) - n
            at = grams[np.repeat(begins[batch] - own, n) + np.arange(n.sum())]
            scores = np.add.reduceat(features[at], own, axis=0) + features[words[batch]].sum(1)
            grid = scores.reshape(CHAIN_WORDS, -1, k)
            found, pairs = forward_backward(grid, transitions)
            true = np.eye(k)[targets[batch]].reshape(grid.shape)
            slope = (true - found).reshape(-1, k)
            rows = np.concatenate([at, words[batch].ravel()])
            slopes = np.concatenate([np.repeat(slope, n, axis=0), np.repeat(slope, words.shape[1], axis=0)])
            step = np.stack([np.bincount(rows, slopes[:, j], size) for j in range(k)], 1)
            step[0] = 0
            squares += step**2
            features += 0.3 * step / np.sqrt(squares)
            pair_slope = np.einsum("tci,tcj->ij", true[:-1], true[1:]) - pair_totals(*pairs)
            transitions += 0.5 * pair_slope / grid[..., 0].size
    return LanguageModel(languages, features.astype(np.float32), transitions)


def sample_by_language(docs: DataFrame, per_language: int = 200) -> tuple[list[str], list[str]]:
    """Texts and languages of up to ``per_language`` documents per language, those of lowest hashed id."""
    ids = docs.where("lang is not null and text is not null").select("doc_id", "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = ids.withColumn("rank", rank).where(F.col("rank") <= per_language).select("doc_id")
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where("lang is not null and text is not null")
    rows = rows.select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda row: row.doc_id)
    return [row.text for row in rows], [row.lang for row in rows]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text, and how many of its words are in which.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``lang_pred``, ``score`` (its mean probability over the words, 0 to 1)
    and ``words``, a map from language to the number of words labelled so.  A null text,
    or one without a letter, is ``und`` with score 0 and no words; so is every text if the
    model has learned no language.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, k = np.array(model.languages, object), len(model.languages)
        for batch in batches:
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column("text")):
                found, before = model.word_probabilities(data, offsets)
                counts = np.diff(before)
                sums = np.concatenate([np.zeros((1, k)), np.cumsum(found, 0, dtype=np.float64)])
                mean = np.diff(sums[before], axis=0) / np.maximum(counts, 1)[:, None]
                best = mean.argmax(1)
                known = lettered[first:end]
                text = np.repeat(np.arange(end - first), counts)
                labelled = np.bincount(text * k + found.argmax(1), minlength=(end - first) * k).reshape(-1, k)
                labelled[~known] = 0
                row, lang = np.nonzero(labelled)
                words = pa.MapArray.from_arrays(
                    pa.array(np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)),
                    pa.array(names[lang], pa.string()),
                    pa.array(labelled[row, lang].astype(np.int64)),
                )
                score = np.clip(np.where(known, mean[np.arange(len(best)), best], 0), 0, 1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                        pa.array(score),
                        words,
                    ],
                    names=["doc_id", "lang_pred", "score", "words"],
                )

    if not model.languages:
        nothing = F.create_map().cast("map<string, long>")
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), nothing.alias("words"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        label, "doc_id long, lang_pred string, score double, words map<string, long>"
    )
