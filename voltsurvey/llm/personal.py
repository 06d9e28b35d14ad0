"""Find personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain rules find what is written in the usual way.  A semi-Markov conditional
random field then adds what they miss, such as ``ann [at] example [dot] org``
or a phone number without ``+``.  It scores whole runs of at most MOST_TOKENS
tokens by what they hold, look like and stand between, and dynamic programming
picks the set of runs and kinds with the highest total.  All other tokens score
0, so only runs that score above 0 take part.

The model learns from the documents' own e-mail addresses and numbers, in the
places where they stand, but written in other ways, and from dates, amounts and
the like in their stead.  Documents without any give a model that adds nothing.
What the rules find always stays; a missing text counts as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCUMENTS = 20_000  # documents, at most, whose addresses and numbers the model learns from
TRAINING_SPANS = 2_000  # of these, at most so many addresses and numbers
MOST_TOKENS = 24
CONTEXT = 40  # characters on each side that a model sees

SPANS = "array<struct<kind:string, start:int, end:int, by_rule:boolean>>"

# ---------------------------------------------------------------- rules

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[+0-9][ ().0-9+-]{6,}")  # holds whole addresses and numbers only
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in text.split(".")))


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def by_rules(text: str) -> list[tuple[int, int, int]]:
    """(number in KINDS, start, end) of all addresses and numbers in their usual form."""
    found, last = [], 0
    for at in DOMAIN.finditer(text) if "@" in text else ():
        start = at.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at.start():
            last = at.end()
            found.append((0, start, last))
    for run in NUMBERS.finditer(text):
        for kind, (pattern, valid) in enumerate(((IP, is_ip), (CARD, is_card), (PHONE, is_phone)), 1):
            found += [(kind, m.start(), m.end()) for m in pattern.finditer(text, *run.span()) if valid(m.group())]
    return sorted(found)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """What the rules left of ``text``: each span is blanked out with zero characters."""
    parts, at = [], 0
    for start, end in sorted(span[1:] for span in spans):
        if end > at:
            parts += [text[at:start], "\0" * (end - max(start, at))]
            at = end
    return "".join(parts) + text[at:]


# ---------------------------------------------------------------- candidate runs and their features

TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|.", re.DOTALL)
NUMBER_LIKE = re.compile(r"[0-9][0-9 ()\[\].,:+/_-]{5,}[0-9]")
AT_LIKE = re.compile(r"[@\[({](?:(?<=@)|(?i: ?at ?)[\])}])")
OTHER, LETTERS, DIGITS, SPACE = range(4)
SIGNS = "+-./()[]{}@_:,"
BLOCK = 50_000

DIGIT_STEPS = (1, 4, 7, 9, 11, 13, 16, 17, 20)
GROUP_STEPS = (1, 2, 3, 4, 5, 6, 8)


def windows(text: str) -> list[tuple[int, int]]:
    """The surroundings of all digits and at-signs that may belong to personal data."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(m.span() for pattern in (NUMBER_LIKE, AT_LIKE) for m in pattern.finditer(text)):
        start, end = max(start - CONTEXT, 0), min(end + CONTEXT, len(text))
        if merged and start <= merged[-1][1]:
            start, end = merged[-1][0], max(merged.pop()[1], end)
        merged.append((start, end))
    return merged


def sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


class Tokens:
    """The tokens of some texts' windows, with what is needed to describe any run of them."""

    def __init__(self, pieces: list[tuple[int, int, str]]):
        """``pieces``: each window's number of its text, start therein, and characters."""
        matches = [(k, at, m) for k, (_, at, piece) in enumerate(pieces) for m in TOKEN.finditer(piece)]
        words = [m.group() for _, _, m in matches]
        self.window = np.array([k for k, _, _ in matches], np.int64)
        self.start = np.array([at + m.start() for _, at, m in matches], np.int64)
        self.end = np.array([at + m.end() for _, at, m in matches], np.int64)
        first = np.array([w[0] for w in words], "U1")
        self.kind = np.select([np.char.isdigit(first) & (first < "\x80"), np.char.isalpha(first) & (first < "\x80"), first == " "], [DIGITS, LETTERS, SPACE], OTHER)
        self.sign = np.array([1 + SIGNS.find(w[0]) for w in words], np.int64)
        size, digit = self.end - self.start, self.kind == DIGITS
        self.breaks = sums((self.kind == OTHER) & (self.sign == 0))
        self.digits, self.groups = sums(np.where(digit, size, 0)), sums(digit)
        self.letters, self.spaces = sums(self.kind == LETTERS), sums(self.kind == SPACE)
        self.signs = [sums(self.sign == k) for k in range(1, len(SIGNS) + 1)]
        small = np.array([d and len(w) <= 3 and int(w) <= 255 for w, d in zip(words, digit)], bool)
        self.large, self.fours = sums(digit & ~small), sums(digit & (size == 4))
        at = np.array([w.lower() in ("@", "at") for w in words], bool)
        dot = np.array([w.lower() in (".", "dot") for w in words], bool)
        self.at, self.dots = sums(at), sums(dot)
        # Spaces that don't set off an at-sign or a dot, and full stops that end a sentence.
        link = at | dot | np.isin(self.sign, [1 + SIGNS.index(c) for c in "()[]{}"])
        before, after = np.concatenate([[False], link[:-1]]), np.concatenate([link[1:], [False]])
        space = np.concatenate([self.kind[1:] == SPACE, [True]]), np.concatenate([[True], self.kind[:-1] == SPACE])
        self.gaps, self.stops = sums((self.kind == SPACE) & ~before & ~after), sums(dot & space[0] & ~space[1])
        self.link = np.concatenate([at | dot, [False, False]])
        self.leads_on = self.link[:-1] | (np.concatenate([self.kind == SPACE, [False]]) & self.link[1:])  # to an at-sign or a dot
        # Check sums over digits, with every second one doubled, for runs that end at an even or odd digit.
        values = np.array([int(c) for w, d in zip(words, digit) if d for c in w], np.int64)
        doubled, odd = values * 2 - 9 * (values > 4), np.arange(len(values)) % 2 == 1
        self.checks = sums(np.where(odd, doubled, values)), sums(np.where(odd, values, doubled))

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """First tokens, and tokens after the last, of all runs that could be personal data."""
        n = len(self.kind)
        starts = np.flatnonzero(np.isin(self.kind, (DIGITS, LETTERS)) | np.isin(self.sign, (1 + SIGNS.index("+"), 1 + SIGNS.index("("))))
        ends = np.isin(self.kind, (DIGITS, LETTERS))
        for k in range(0, len(starts), BLOCK):
            for length in range(1, MOST_TOKENS + 1):
                i = starts[k:k + BLOCK]
                i = i[i + length <= n]
                j = i + length
                holds = (self.digits[j] - self.digits[i] >= 4) | (self.at[j] > self.at[i])
                keep = holds & ends[j - 1] & (self.window[i] == self.window[j - 1]) & (self.breaks[i] == self.breaks[j])
                if keep.any():
                    yield i[keep], j[keep]

    def features(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """One row of zeros and ones for each run."""
        n = len(self.kind)

        def within(total: np.ndarray) -> np.ndarray:
            return total[j] - total[i]

        def neighbour(at: np.ndarray) -> list[np.ndarray]:
            inside = (at >= 0) & (at < n)
            near = np.where(inside, at, 0)
            inside &= self.window[near] == self.window[i]
            kind = np.where(inside, self.kind[near], SPACE)
            return [kind == LETTERS, kind == DIGITS, kind == SPACE, (kind == OTHER) & (self.sign[near] > 0)]

        digits, groups, at, dots = within(self.digits), within(self.groups), within(self.at), within(self.dots)
        a, b = self.digits[i], self.digits[j]
        check = np.where(b % 2 == 1, self.checks[0][b] - self.checks[0][a], self.checks[1][b] - self.checks[1][a]) % 10 == 0
        signs = [within(s) > 0 for s in self.signs]
        letters = within(self.letters) > 0
        columns = [
            np.ones(len(i), bool), *[digits >= s for s in DIGIT_STEPS], *[groups >= s for s in GROUP_STEPS],
            (digits >= 13) & (digits <= 19) & check & ~letters, (groups == 4) & (within(self.large) == 0) & (dots == 3) & ~letters,
            (groups == within(self.fours)) & (groups == 4), letters, *signs, within(self.spaces) > 0,
            at == 1, at > 1, (at == 1) & (dots > 0), (at == 1) & (within(self.gaps) == 0) & (dots > 0) & (within(self.stops) == 0),
            within(self.gaps) > 0, within(self.stops) > 0,
            self.kind[i] == DIGITS, self.kind[i] == LETTERS, self.kind[j - 1] == DIGITS, self.kind[j - 1] == LETTERS,
            (self.kind[j - 1] == DIGITS) & (self.end[j - 1] - self.start[j - 1] == 4), (self.kind[i] == DIGITS) & (self.end[i] - self.start[i] == 4),
            (self.kind[i] == DIGITS) & (self.end[i] - self.start[i] == 3), ~letters & (digits >= 9) & (digits <= 15) & (groups >= 3) & (groups <= 5),
            self.link[i], self.link[j - 1], self.leads_on[j] & letters, *neighbour(i - 1), *neighbour(j), *neighbour(i - 2), *neighbour(j + 1),
        ]
        return np.stack(columns, 1).astype(np.float32)


# ---------------------------------------------------------------- the model

@dataclass
class SpanModel:
    weights: np.ndarray | None  # (features, kinds)

    def spans(self, pieces: list[tuple[int, int, str]]) -> list[tuple[int, int, int, int]]:
        """The best set of runs, as (number of text, number in KINDS, start, end)."""
        if self.weights is None or not pieces:
            return []
        tokens = Tokens(pieces)
        good = []
        for i, j in tokens.runs():
            scores = tokens.features(i, j) @ self.weights
            k = np.flatnonzero(scores.max(1) > 0)
            good += zip(j[k].tolist(), i[k].tolist(), scores[k].max(1).tolist(), scores[k].argmax(1).tolist())
        # The best total up to each token where a run ends; in between it stays the same.
        good.sort()
        ends, totals, taken = [0], [0.0], [None]
        for j, i, score, kind in good:
            before = int(np.searchsorted(ends, i, "right")) - 1 if i < ends[-1] else len(ends) - 1
            if totals[before] + score > totals[-1]:
                ends.append(j)
                totals.append(totals[before] + score)
                taken.append((i, j, kind, before))
        out, at = [], len(ends) - 1
        while taken[at]:
            i, j, kind, at = taken[at]
            out.append((pieces[tokens.window[i]][0], kind, int(tokens.start[i]), int(tokens.end[j - 1])))
        return out[::-1]


def rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same address or number as people write it to get round rules, or by habit."""
    def one_of(*choices: str) -> str:
        return choices[rng.integers(len(choices))]

    digits = digits_of(text)
    if kind == 0:
        local, domain = text.rsplit("@", 1)
        local, domain = one_of(local, re.sub("[^A-Za-z]", "", local) or local), one_of(domain, ".".join(domain.split(".")[-2:]))
        return local + one_of(" @ ", " (at) ", " [at] ", "[at]", "(at)", " {at} ") + domain.replace(".", one_of(".", " . ", " dot ", " [dot] ", "[dot]", "(dot)"))
    if kind == 1:
        return text.replace(".", one_of(" . ", "[.]", "(.)", ". "))
    if kind == 2:
        return one_of(".", "/", "_", " - ", "  ").join(digits[k:k + 4] for k in range(0, len(digits), 4))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    mark = one_of("-", ".", " ", "/")
    return one_of("", "", "00" + digits[:-10] + mark, digits[:-10] and digits[:-10] + mark) + one_of(f"({area}) ", area + mark) + middle + one_of("-", mark) + last


def unlike(rng: np.random.Generator) -> str:
    """Digits and at-signs that are no personal data."""
    def n(low: int, high: int) -> int:
        return int(rng.integers(low, high))

    number, parts = "".join(str(n(0, 10)) for _ in range(16)), (n(1, 13), n(1, 29), n(1900, 2100))
    wrong = number if not luhn(number) else number[:-1] + str((int(number[-1]) + 1) % 10)
    mark = "-./ "[n(0, 4)]
    return (f"{parts[2]}-{parts[0]:02}-{parts[1]:02}", mark.join(f"{p:02}" for p in parts), f"{n(0, 24):02}:{n(0, 60):02}:{n(0, 60):02}",
            f"{parts[2]}-{parts[0]:02}-{parts[1]:02} {n(0, 24):02}:{n(0, 60):02}:{n(0, 60):02}", f"{n(1, 999)},{n(100, 999)},{n(100, 999)}.{n(10, 99)}",
            f"{n(1, 999)}.{n(100, 999)}.{n(100, 999)},{n(10, 99)}", f"{parts[2]}-{n(1900, 2100)}", number[:n(7, 13)], wrong, mark.join(wrong[k:k + 4] for k in range(0, 16, 4)),
            f"{n(1, 20)}.{n(0, 20)}.{n(0, 200)}", f"978-{n(0, 10)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 10)}", f"{n(2, 9)} @ {n(1, 99)}.{n(10, 99)}", "@" + "abcdefgh"[:n(3, 8)],
            " ".join(str(n(1, 100)) for _ in range(n(4, 12))), f"3.{number[:n(6, 12)]}", f"[{n(1, 99)}, {n(1, 99)}, {n(1, 99)}, {n(1, 99)}]", f"{n(100, 2000)}/{n(100, 2000)}/{n(10, 99)}")[n(0, 18)]


def fit(examples: list[tuple[int, str, str, str]], steps: int = 250, rate: float = 0.2, decay: float = 2e-4) -> SpanModel:
    """Fit by the likelihood of the whole segmentation of each window.

    ``examples``: number in KINDS, text, and what stands before and after it.
    """
    if not examples:
        return SpanModel(None)
    rng, pieces, truth = np.random.default_rng(11), [], {}
    for kind, text, before, after in examples:
        shown = rewritten(kind, text, rng)
        truth[len(pieces), len(before), len(before) + len(shown)] = kind
        pieces.append((len(pieces), 0, before + shown + after))
        pieces.append((len(pieces), 0, before + unlike(rng) + after))
    tokens = Tokens(pieces)
    runs = list(tokens.runs())
    i, j = (np.concatenate(x) for x in zip(*runs))
    x = tokens.features(i, j)
    first = np.searchsorted(tokens.window, np.arange(len(pieces) + 1))
    window, longest = tokens.window[i], int(np.diff(first).max())
    a, b = i - first[window], j - first[window]  # places within the window
    gold = np.zeros((len(i), len(KINDS)), np.float32)
    for k, key in enumerate(zip(window.tolist(), tokens.start[i].tolist(), tokens.end[j - 1].tolist())):
        if key in truth:
            gold[k, truth[key]] = 1
    by_end, by_start = ([np.flatnonzero(place == t) for t in range(longest + 1)] for place in (b, a))

    weights, mean, square = (np.zeros((x.shape[1], len(KINDS)), np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        scores = np.clip(x @ weights, -30, 30)
        terms = np.exp(scores)
        one = terms.sum(1).astype(np.float64)
        # Sums over all ways to cut a window before and after each token, scaled to stay small.
        ahead, behind = np.ones((len(pieces), longest + 1)), np.ones((len(pieces), longest + 1))
        for t in range(1, longest + 1):
            k = by_end[t]
            ahead[:, t] = ahead[:, t - 1] + np.bincount(window[k], one[k] * ahead[window[k], a[k]], len(pieces))
        for t in range(longest - 1, -1, -1):
            k = by_start[t]
            behind[:, t] = behind[:, t + 1] + np.bincount(window[k], one[k] * behind[window[k], b[k]], len(pieces))
        chance = terms * (ahead[window, a] * behind[window, b] / ahead[window, longest])[:, None]
        slope = x.T @ (chance - gold).astype(np.float32) / len(pieces) + decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights = weights - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return SpanModel(weights)


# ---------------------------------------------------------------- on documents

def train(docs: DataFrame, most_documents: int = TRAINING_DOCUMENTS, most_spans: int = TRAINING_SPANS) -> SpanModel:
    """Fit on the addresses and numbers of the documents whose ids have the smallest hashes."""

    @F.arrow_udf("array<struct<kind:int, text:string, before:string, after:string>>")
    def examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for text in texts.to_pylist():
                spans = by_rules(text or "")
                rest = masked(text or "", spans)
                found.append([{"kind": k, "text": text[a:b], "before": rest[max(a - CONTEXT, 0):a], "after": rest[b:b + CONTEXT]}
                              for k, a, b in spans if b - a <= 2 * CONTEXT])
            yield pa.array(found, pa.list_(pa.struct([("kind", pa.int32()), *[(c, pa.string()) for c in ("text", "before", "after")]])))

    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.explode(examples("text")).alias("e")).select("e.*").distinct())
    return fit(sorted(map(tuple, rows.orderBy(F.xxhash64("text", "before", "after"), "text", "before", "after").limit(most_spans).collect())))


def personal_spans(text: Column, model: SpanModel) -> Column:
    """All personal data in ``text``: kind, start, end (in characters) and
    whether a rule found it, ordered as KINDS, then by start."""

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, pieces = [], []
            for number, text in enumerate(texts):
                text = text.as_py() or ""
                known = by_rules(text)
                found.append([(*span, True) for span in known])
                text = masked(text, known)
                pieces += [(number, start, text[start:end]) for start, end in windows(text)]
            for number, *span in model.spans(pieces):
                found[number].append((*span, False))
            yield pa.array([[{"kind": KINDS[k], "start": a, "end": b, "by_rule": rule} for k, a, b, rule in sorted(row)] for row in found],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())])))

    return spans(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each piece of personal data replaced by its kind, as in ``[email]``.

    Of pieces that overlap, the first counts.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    whole = F.aggregate(ordered, start, lambda acc, s: F.when(s.start < acc["at"], acc).otherwise(F.struct(
        F.concat(acc["done"], F.substring(text, acc["at"] + 1, s.start - acc["at"]), F.lit("["), s.kind, F.lit("]")).alias("done"), s.end.alias("at"))))
    return F.concat(whole["done"], F.substring(text, whole["at"] + 1, F.length(text)))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts and digest of what the rules find, and all spans."""
    docs = read(spark, folder, "documents")
    spans = docs.select("doc_id", personal_spans(F.col("text"), train(docs)).alias("spans"))

    def listed(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(ruled, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    ruled = F.filter("spans", lambda s: s.by_rule)
    return spans.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(ruled), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
