"""Find personal data by fixed patterns and by a character-level tagger.

The patterns find e-mail and IP addresses, card numbers and international phone
numbers, each with its own check; numbers that stand side by side are told apart.  The
tagger is a bidirectional LSTM with CRF transitions; it finds all these kinds, and what has
no fixed form: access secrets, and phone numbers written without a country code.  Whole
texts are tagged, in overlapping windows; the characters next to a cut take their tags from
the window that shows more of the text around them, so that a value is found whole.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflows.llm.language_crf import forward_backward, pair_totals
from lakeflows.llm.text_hashing import text_slices

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
WINDOW = 96
#: Texts are tagged in windows of this length; the tags of EDGE characters next to a cut come from the other window.
READ = 512
EDGE = 24
HIDDEN = 16
#: One code for each ASCII character, one for other letters and one for all else.
CODES = 130

_MARK = re.compile(r"[0-9@]")
# Each pattern starts only where a run of its first characters starts, which finds the same matches in linear time.
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"\(?[0-9]{2,4}\)?[\x20.-][0-9]{2,4}(?:[\x20.-][0-9]{2,4})+")
# The same kinds as they stand alone, for values that the patterns above match together with a neighbour.
_ALONE = (
    ("ip", re.compile(r"(?<![0-9])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{16,19}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])(?:[0-9]{4}[\x20-]){3}[0-9]{4}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])(?:[0-9]{4}[\x20-]){4}[0-9]{1,3}(?![0-9])")),
)
_GROUP = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[^\s@]+@[^\s@.]+(?:\.[^\s@.]+)+")
_SECRET_TAIL = re.compile(r"[A-Za-z0-9_+/!#$%&*@-]*")
_SECRET = re.compile(r"[!-~]{4,}")
_ASSIGNED = re.compile(r"[=:]\s{0,2}[\"']?\Z")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and _luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(_digits(text)) <= 15


_CHECKS = {"ip": (_IP, _is_ip), "card": (_CARD, _is_card), "phone": (_PHONE, _is_phone)}


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all pattern matches that pass their check, by kind, then start."""
    if not _MARK.search(text):
        return []
    found = []
    end = 0
    for host in _HOST.finditer(text):
        # the mailbox is the run of its characters before the @, from the last match on
        at = host.start()
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < at:
            end = host.end()
            found.append(("email", start, end))
    for kind, (pattern, valid) in _CHECKS.items():
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(m[0])]
    return found


def neighbour_spans(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """(kind, start, end) of numbers that :func:`base_spans` misses beside another number.

    A pattern matches two cards, or a phone number and an IP address, as one value, which
    then fails its check.  Here each is looked for alone, outside the spans of ``base``.
    """
    found: list[tuple[str, int, int]] = []
    if not _MARK.search(text):
        return found
    taken = bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"\1" * (end - start)

    def take(kind: str, start: int, end: int) -> bool:
        if any(taken[start:end]) or not _CHECKS[kind][1](text[start:end]):
            return False
        taken[start:end] = b"\1" * (end - start)
        found.append((kind, start, end))
        return True

    for kind, pattern in _ALONE:
        match = pattern.search(text)
        while match:
            match = pattern.search(text, match.end() if take(kind, *match.span()) else match.start() + 1)
    for match in _PHONE.finditer(text):
        # the number ends before the next value, or else with the group that brings it to ten digits
        start = match.start()
        stop = taken.find(1, start, match.end())
        groups = [g.end() for g in _GROUP.finditer(text, start, match.end() if stop < 0 else stop)]
        if groups and not take("phone", start, groups[-1]):
            take("phone", start, next((end for end in groups if len(_digits(text[start:end])) >= 10), start))
    return found


def _char_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(points < 128, points, np.where(points < 0x2000, 128, 129)).astype(np.int64)


@dataclass
class Tagger:
    """Weights of both directions (first axis), of the output layer and of the transitions."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def new(cls, rng: np.random.Generator) -> Tagger:
        labels = len(KINDS) + 1
        return cls(
            rng.normal(0, 0.3, (2, CODES, 4 * HIDDEN)),
            rng.normal(0, 0.2, (2, HIDDEN, 4 * HIDDEN)),
            rng.normal(0, 0.2, (2 * HIDDEN, labels)),
            np.zeros(labels),
            np.zeros((labels, labels)),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias, self.transitions]

    def states(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Hidden states (steps, windows, both directions) and what each step needs for its gradient."""
        both = np.stack([codes, codes[:, ::-1]])
        h = c = np.zeros((2, len(codes), HIDDEN))
        out, kept = [], []
        for t in range(codes.shape[1]):
            fed = np.stack([self.inputs[0][both[0, :, t]], self.inputs[1][both[1, :, t]]]) + h @ self.recurrent
            gates = 1 / (1 + np.exp(-fed[..., : 3 * HIDDEN]))
            new = np.tanh(fed[..., 3 * HIDDEN :])
            i, f, o = gates[..., :HIDDEN], gates[..., HIDDEN : 2 * HIDDEN], gates[..., 2 * HIDDEN :]
            before = c, h
            c = f * c + i * new
            squashed = np.tanh(c)
            h = o * squashed
            out.append(h)
            kept.append((i, f, o, new, squashed, *before))
        out = np.stack(out)
        return np.concatenate([out[:, 0], out[::-1, 1]], 2), kept

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log-likelihood per window, in the order of :meth:`weights`."""
        states, kept = self.states(codes)
        found, pairs = forward_backward(states @ self.output + self.bias, self.transitions)
        true = np.eye(len(self.bias))[tags.T]
        slope = (true - found) / len(codes)
        moves = (np.einsum("tci,tcj->ij", true[:-1], true[1:]) - pair_totals(*pairs)) / len(codes)
        flat = slope.reshape(-1, slope.shape[2])
        down = slope @ self.output.T
        down = np.stack([down[..., :HIDDEN], down[::-1, :, HIDDEN:]], 1)
        to_recurrent = np.zeros_like(self.recurrent)
        to_fed = np.empty((len(kept), 2, len(codes), 4 * HIDDEN))
        dh = dc = np.zeros((2, len(codes), HIDDEN))
        for t in range(len(kept) - 1, -1, -1):
            i, f, o, new, squashed, c, h = kept[t]
            dh = dh + down[t]
            dc = dc + dh * o * (1 - squashed**2)
            fed = to_fed[t]
            fed[..., :HIDDEN] = dc * new * i * (1 - i)
            fed[..., HIDDEN : 2 * HIDDEN] = dc * c * f * (1 - f)
            fed[..., 2 * HIDDEN : 3 * HIDDEN] = dh * squashed * o * (1 - o)
            fed[..., 3 * HIDDEN :] = dc * i * (1 - new**2)
            to_recurrent += h.transpose(0, 2, 1) @ fed
            dh, dc = fed @ self.recurrent.transpose(0, 2, 1), dc * f
        to_inputs = np.zeros_like(self.inputs)
        for way, seen in enumerate((codes, codes[:, ::-1])):
            np.add.at(to_inputs[way], seen.T, to_fed[:, way])
        return [to_inputs, to_recurrent, states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(0), moves]

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The most likely tags of each window (windows, steps), by Viterbi.

        The states are those of :meth:`states`, in single precision and with one array per gate.
        """
        count, steps = codes.shape

        def by_gate(weights: np.ndarray) -> np.ndarray:
            parts = weights.reshape(2, -1, 4, HIDDEN).transpose(0, 2, 1, 3).astype(np.float32)
            # all gates are read off 1 / (1 + exp(x)), which takes less time than tanh
            parts[:, :3] *= -1
            parts[:, 3] *= -2
            return np.ascontiguousarray(parts)

        def logistic(x: np.ndarray) -> np.ndarray:
            np.exp(x, out=x)
            x += 1
            return np.divide(1, x, out=x)

        inputs, recurrent = by_gate(self.inputs), by_gate(self.recurrent)
        output, moves = self.output.astype(np.float32), self.transitions.astype(np.float32)
        seen = np.ascontiguousarray(codes.T)
        states = np.empty((2, steps, count, HIDDEN), np.float32)
        h = c = np.zeros((2, count, HIDDEN), np.float32)
        fed = np.empty((2, 4, count, HIDDEN), np.float32)
        for t in range(steps):
            np.matmul(h[:, None], recurrent, out=fed)
            fed[0] += inputs[0].take(seen[t], 1)
            fed[1] += inputs[1].take(seen[-1 - t], 1)
            np.minimum(fed, 80, out=fed)  # beyond that exp is infinite
            logistic(fed)
            c = fed[:, 1] * c + fed[:, 0] * (2 * fed[:, 3] - 1)
            h = fed[:, 2] * (2 * logistic(np.maximum(c, -40) * -2) - 1)
            states[0, t], states[1, -1 - t] = h
        scores = states[0] @ output[:HIDDEN] + states[1] @ output[HIDDEN:] + self.bias.astype(np.float32)
        best = np.ascontiguousarray(scores.transpose(0, 2, 1))
        for t in range(1, steps):
            best[t] += (best[t - 1][:, None] + moves[:, :, None]).max(0)
        tags = np.empty((steps, count), np.int8)
        tags[-1] = best[-1].argmax(0)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = (best[t - 1] + moves.take(tags[t], 1)).argmax(0)
        return tags.T


def made_up_example(rng: random.Random, text: str) -> tuple[str, list[int]]:
    """A window of ordinary text with made-up values in it, and its tags.

    Numbers that are no personal data, such as years and versions, are put in untagged.
    """

    def some(characters: str, low: int, high: int) -> str:
        return "".join(rng.choice(characters) for _ in range(rng.randint(low, high)))

    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"

    def group(n: int) -> str:
        return some(digits, n, n)

    pieces: list[tuple[str, str | None]] = [(" " * EDGE, None)]
    at = rng.randrange(max(1, len(text) - WINDOW))
    while sum(len(x) for x, _ in pieces) < WINDOW + EDGE:
        length = rng.choice([rng.randint(5, 50), rng.randint(5, 50), WINDOW])
        plain = text[at : at + length] + " "
        form = rng.random()
        if form < 0.15:
            plain = plain.upper()
        elif form < 0.25:
            plain = (rng.choice(plain.split() or ["a"]) + rng.choice([" ", "! ", "!! ", "*** "])) * rng.randint(2, 9)
        pieces.append((plain, None))
        at += length
        kind = rng.choice([*KINDS, "secret", "secret", "plain", "plain", "plain"])
        if kind == "email":
            value = some(small, 2, 9) + rng.choice([".", "_", ""]) + some(digits + small, 1, 4) + "@" + some(small, 3, 8) + rng.choice([".com", ".org", ".co.uk", ".example.com"])
        elif kind == "ip":
            value = ".".join(str(rng.randrange(256)) for _ in range(4))
        elif kind == "card":
            value = rng.choice(["", " ", "-"]).join(group(4) for _ in range(4))
        elif kind == "phone":
            value = rng.choice(["+1 ({}) {}-{}", "({}) {}-{}", "{}-{}-{}", "+44 {} {} {}", "{} {} {}"]).format(group(3), group(3), group(4))
        elif kind == "secret":
            name = rng.choice(["token", "api_key", "secret", "password", "key", "access_token"])
            if rng.random() < 0.2:
                pieces.append((rng.choice(["the ", "a ", ""]) + name + " ", None))
                continue
            if rng.random() < 0.25:
                # a key in the middle of a sentence
                pieces.append((some(rng.choice([small, small.upper(), small + small.upper()]) + digits, 18, 48), kind))
                pieces.append((rng.choice([" ", ". ", ", ", "\n"]), None))
                continue
            quote = rng.choice(['"', "'", "", ""])
            pieces.append((rng.choice([name, name.upper()]) + rng.choice([" = ", "=", ": "]) + quote, None))
            letters = rng.choice(["abcdef", "ABCDEF", small, small + small.upper()])
            # keys are long, passwords short; both may lack digits
            characters = rng.choice([letters + digits, letters + digits, letters])
            value = some(characters, 18, 48) if rng.random() < 0.6 else some(rng.choice([characters, small, small + digits + "!#$%&*"]), 6, 16)
            pieces.append((value, kind))
            pieces.append((quote + " ", None))
            continue
        else:
            kind = None
            value = rng.choice([group(4), group(2), some(digits, 5, 12), "1." + group(1) + "." + group(2), "$" + group(3), group(4) + "-" + group(2) + "-" + group(2), "@ " + some(small, 3, 6)])
        pieces.append((value, kind))
        pieces.append((rng.choice([" ", ". ", ", ", "\n"]), None))
    whole = "".join(x for x, _ in pieces)
    tags = [KINDS.index(kind) + 1 if kind else 0 for x, kind in pieces for _ in x]
    # a fifth of the windows show the beginning of a text
    cut = 0 if rng.random() < 0.2 else rng.randrange(EDGE, len(whole) - WINDOW + 1)
    return whole[cut : cut + WINDOW], tags[cut : cut + WINDOW]


def train_tagger(texts: list[str], steps: int = 450, batch: int = 48, seed: int = 3) -> Tagger:
    """Fit the tagger on windows of ``texts`` into which labelled, made-up values are put."""
    rng, draw = np.random.default_rng(seed), random.Random(seed)
    texts = [t for t in texts if len(t) > WINDOW] or ["lorem ipsum dolor sit amet " * 8]
    tagger = Tagger.new(rng)
    means = [np.zeros_like(w) for w in tagger.weights()]
    squares = [np.zeros_like(w) for w in tagger.weights()]
    for step in range(1, steps + 1):
        windows, tags = zip(*(made_up_example(draw, draw.choice(texts)) for _ in range(batch)))
        slopes = tagger.gradients(np.stack([_char_codes(w) for w in windows]), np.array(tags))
        norm = np.sqrt(sum((g**2).sum() for g in slopes))
        rate = 0.02 * min(1.0, 2 - 2 * step / (steps + 1))
        for weight, slope, mean, square in zip(tagger.weights(), slopes, means, squares):
            slope = slope / max(1.0, norm / 5)
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weight += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return tagger


def _valid(kind: str, value: str, before: str) -> bool:
    """Whether a tagged value, after the characters ``before``, has the form of its kind."""
    if kind == "secret":
        # one repeated character is filler or a secret already masked;
        # a digit, many capitals or an assignment tell a secret from a word
        told = re.search("[0-9]|[A-Z]{16}", value) or _ASSIGNED.search(before)
        return bool(told and _SECRET.fullmatch(value)) and len(set(value)) > 1
    if kind == "email":
        return _ADDRESS.fullmatch(value) is not None
    pattern, valid = _CHECKS[kind]
    fits = pattern.fullmatch(value) or (kind == "phone" and _LOCAL_PHONE.fullmatch(value))
    return bool(fits) and valid(value)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each text and whose form fits their kind."""
    # blanks before a text stand for the characters that other windows begin with
    codes = [_char_codes(" " * EDGE + text) for text in texts]
    places = [(n, at) for n, text in enumerate(texts) if text for at in range(0, max(1, len(text) - EDGE), READ - 2 * EDGE)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    all_tags = [np.zeros(len(text), np.int8) for text in texts]
    for cut in range(0, len(places), 512):
        part = places[cut : cut + 512]
        windows = np.full((len(part), READ), ord(" "))
        for window, (n, at) in zip(windows, part):
            piece = codes[n][at : at + READ]
            window[: len(piece)] = piece
        for (n, at), tags in zip(part, tagger.tags(windows)):
            # the next window tags this one's last characters anew
            all_tags[n][at : at + READ - EDGE] = tags[EDGE : len(codes[n]) - at]
    for n, tags in enumerate(all_tags):
        if not tags.any():
            continue
        text = texts[n]
        change = np.flatnonzero(np.diff(tags)) + 1
        for a, b in zip([0, *change], [*change, len(tags)]):
            if tags[a]:
                kind, start, end = KINDS[tags[a] - 1], int(a), int(b)
                # the outermost characters may belong to the text around
                value = text[start:end].strip(" \n\"'.,;:=")
                start = text.index(value, start)
                end = start + len(value)
                if kind in _CHECKS:
                    # a number goes on to its last digit, and a phone number starts with its +
                    while start and text[start - 1] in "0123456789":
                        start -= 1
                    while end < len(text) and text[end] in "0123456789":
                        end += 1
                    start -= kind == "phone" and text[start - 1 : start] == "+"
                if kind == "secret":
                    # a secret goes on to the end of its word
                    while start and _SECRET_TAIL.match(text[start - 1])[0]:
                        start -= 1
                    end += len(_SECRET_TAIL.match(text, end)[0])
                if _valid(kind, text[start:end], text[max(0, start - 4) : start]) and (kind, start, end) not in found[n][-1:]:
                    found[n].append((kind, start, end))
    return found


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about a megabyte of text, so that workers stay small."""
    for batch in batches:
        for first, end, _, _ in text_slices(batch.column("text")):
            yield batch.slice(first, end - first)


def personal_data_spans(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Spans of personal data in every text.

    ``docs`` needs ``text``; all its columns stay, and one named ``personal_data`` is
    replaced.  ``personal_data`` lists ``kind``, ``start``, ``end`` (code points, end
    exclusive) and ``by_pattern``, in the order of :data:`KINDS`, then by start.
    ``by_pattern`` marks the spans of :func:`base_spans`.  A tagged span that touches one of
    these or of :func:`neighbour_spans` is left out.  A null text has none.
    """
    docs = docs.drop("personal_data")
    kind = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
    schema = docs.withColumn("personal_data", F.array().cast(kind)).schema
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            texts = [x or "" for x in batch.column("text").to_pylist()]
            rows = []
            for text, tagged in zip(texts, tagged_spans(texts, tagger)):
                base = base_spans(text)
                extra = neighbour_spans(text, base)
                fixed = base + extra
                extra += [x for x in tagged if all(x[2] <= start or end <= x[1] for _, start, end in fixed)]
                spans = [(*x, True) for x in base] + [(*x, False) for x in extra]
                spans.sort(key=lambda x: (KINDS.index(x[0]), x[1]))
                rows.append([dict(zip(("kind", "start", "end", "by_pattern"), x)) for x in spans])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rows, arrow)], names=[*batch.schema.names, "personal_data"]
            )

    return docs.mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span of personal data by its kind in angle brackets, such as ``<email>``.

    Overlapping spans are replaced together, under the kind of the first.  All columns
    and rows stay; a null text stays null.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _sliced(batches):
            texts = batch.column("text").to_pylist()
            for n, spans in enumerate(batch.column("personal_data").to_pylist()):
                if spans:
                    out, end = [], 0
                    for span in sorted(spans, key=lambda x: (x["start"], -x["end"])):
                        if span["start"] >= end:
                            out += [texts[n][end : span["start"]], f"<{span['kind']}>"]
                        end = max(end, span["end"])
                    texts[n] = "".join(out) + texts[n][end:]
            place = batch.schema.get_field_index("text")
            columns = [pa.array(texts, pa.string()) if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    # a column that already has the name of the spans is put away until they are used
    taken = {"personal_data": "_" + max(docs.columns, key=len)} if "personal_data" in docs.columns else {}
    found = personal_data_spans(docs.withColumnsRenamed(taken), tagger)
    masked = found.mapInArrow(mask, found.schema).drop("personal_data")
    return masked.withColumnsRenamed({away: name for name, away in taken.items()})


def sample_texts(docs: DataFrame, rows: int = 200) -> list[str]:
    """Texts of the ``rows`` documents of lowest hashed id, for training."""
    chosen = docs.where("text is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where("text is not null").select("doc_id", "text").collect()
    return [row.text for row in sorted(found, key=lambda row: row.doc_id)]
