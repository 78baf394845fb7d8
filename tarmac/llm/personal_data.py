"""Personal data in texts: patterns for the regular kinds, a semi-Markov CRF for the rest.

E-mail addresses, IPv4 addresses, payment card numbers and phone numbers follow
fixed patterns. Secrets (keys, access tokens) and account numbers don't. For them a
semi-Markov conditional random field looks at every run of up to four neighbouring
alphanumeric pieces as one candidate, scores features of the whole span, and picks
boundaries and types together by dynamic programming. It learns from the corpus
itself: quoted assignments show what secrets look like, and long digit groups what
account numbers do.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents

PATTERN_KINDS = ["email", "ip", "card", "phone"]
LEARNED_KINDS = ["secret", "account"]
#: Texts, in expectation, that show the learned part what is no personal data.
TRAINING_TEXTS = 4000
#: Most snippets that the learned part is fitted on.
TRAINING_SNIPPETS = 3000
#: Pieces in the longest candidate span.
MAX_PIECES = 4

Span = tuple[int, int, str]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive repeats and the look-behind keep these linear on long runs of digits. The look-behind follows
# the first digit, since a search skips fast only to a character that the pattern starts with.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their ``@``, so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at + 1)
        if domain:
            while start > free and text[start - 1] in _LOCAL:
                start -= 1
        if start < at:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """The spans of the regular kinds, by start and then kind; each kind is matched on its own."""
    found = [(*span, "email") for span in _emails(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], PATTERN_KINDS.index(s[2])))


# --- the learned part ---

_PIECE = re.compile(r"[A-Za-z0-9]+")
# A name, = or :, and a quoted secret; groups of digits. Both start with characters that few places in a text hold.
_SEEDS = [("secret", re.compile(r"[=:](?:(?<=\w[=:])|(?<=\w\x20[=:])) ?[\"']([A-Za-z0-9]{16,})[\"']")),
          ("account", re.compile(r"([0-9](?<![A-Za-z0-9][0-9])(?:[ -]?[0-9]){13,18})(?![A-Za-z0-9])"))]


def _masked(text: str, spans: list[Span]) -> str:
    """The text with known spans blanked out, all offsets unchanged."""
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            parts += [text[at:max(at, start)], "\0" * (end - max(at, start))]
            at = end
    return "".join(parts) + text[at:]


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of alphanumeric pieces with digits, joined by single spaces or hyphens."""
    run: list[tuple[int, int]] = []
    at = _DIGIT.search(text)
    while at:
        start, end = at.start(), _PIECE.match(text, at.start()).end()
        while start and text[start - 1].isascii() and text[start - 1].isalnum():
            start -= 1
        if run and not (start - run[-1][1] == 1 and text[start - 1] in " -"):
            yield run
            run = []
        run.append((start, end))
        at = _DIGIT.search(text, end)
    if run:
        yield run


def _features(text: str, start: int, end: int, pieces: int) -> list[float]:
    """Features of a whole candidate span and of what stands right before it."""
    span, before = text[start:end], text[max(0, start - 4):start]
    size, digits = end - start, sum(c.isdigit() for c in span)
    return [1.0, size < 8, 8 <= size < 14, 14 <= size < 20, 20 <= size < 32, size >= 32, digits == size,
            digits >= size - pieces + 1, 0 < digits < size - pieces + 1, pieces > 1, "=" in before or ":" in before,
            before[-1:] in ('"', "'") and before != "", any(c.isupper() for c in span)]


class SpanModel:
    """A semi-Markov CRF over the pieces of a region; label 0 is a single piece of nothing."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights  # label x feature

    @staticmethod
    def segments(text: str, region: list[tuple[int, int]]) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """All candidates ``(first piece, end piece, label)`` with their features."""
        found, rows = [], []
        for i in range(len(region)):
            for j in range(i + 1, min(i + MAX_PIECES, len(region)) + 1):
                row = _features(text, region[i][0], region[j - 1][1], j - i)
                for label in range(len(LEARNED_KINDS) + 1):
                    if label or j == i + 1:
                        found.append((i, j, label))
                        rows.append(row)
        return found, np.array(rows, float)

    def scores(self, found: list[tuple[int, int, int]], rows: np.ndarray) -> np.ndarray:
        return (rows * self.weights[[label for _, _, label in found]]).sum(axis=1)

    def decode(self, text: str, region: list[tuple[int, int]]) -> list[Span]:
        """The spans of the best segmentation; regions are worked through piece by piece."""
        found, rows = self.segments(text, region)
        best = [(0.0, None)] + [(-np.inf, None)] * len(region)
        for (i, j, label), score in zip(found, self.scores(found, rows)):
            if best[i][0] + score > best[j][0]:
                best[j] = (best[i][0] + score, (i, label))
        spans, j = [], len(region)
        while j:
            i, label = best[j][1]
            if label:
                spans.append((region[i][0], region[j - 1][1], LEARNED_KINDS[label - 1]))
            j = i
        return spans[::-1]

    def gradient(self, found, rows, gold: set[tuple[int, int, int]], size: int) -> np.ndarray:
        """Of the log-likelihood of the segmentation ``gold``, by the forward-backward algorithm."""
        score = self.scores(found, rows)
        ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
        ahead[0] = behind[size] = 0
        for (i, j, _), s in zip(found, score):
            ahead[j] = np.logaddexp(ahead[j], ahead[i] + s)
        for (i, j, _), s in zip(reversed(found), score[::-1]):
            behind[i] = np.logaddexp(behind[i], s + behind[j])
        out = np.zeros_like(self.weights)
        for (i, j, label), s, row in zip(found, score, rows):
            out[label] += row * (((i, j, label) in gold) - np.exp(ahead[i] + s + behind[j] - ahead[size]))
        return out


def _gold(text: str, region: list[tuple[int, int]]) -> set[tuple[int, int, int]]:
    """The segmentation that the seed patterns suggest for a region."""
    first, last = {s: i for i, (s, _) in enumerate(region)}, {e: i + 1 for i, (_, e) in enumerate(region)}
    gold, used = set(), set()
    for label, (_, pattern) in enumerate(_SEEDS, 1):
        for m in pattern.finditer(text):
            i, j = first.get(m.start(1)), last.get(m.end(1))
            if i is not None and j is not None and j - i <= MAX_PIECES and not used & set(range(i, j)):
                gold.add((i, j, label))
                used |= set(range(i, j))
    return gold | {(i, i + 1, 0) for i in range(len(region)) if i not in used}


def train(df: DataFrame, *, key: str = "doc_id", text: str = "text", max_texts: int = TRAINING_TEXTS,
          max_snippets: int = TRAINING_SNIPPETS, epochs: int = 12, rate: float = 0.1) -> SpanModel:
    """Fit the model on at most ``max_snippets`` snippets around digits.

    All texts are searched for the seed patterns, so that rare kinds are learned too: up to
    a quarter of the snippets hold a secret and as many an account number. The others come
    from about ``max_texts`` texts, chosen by key hash. Without any secret or account number
    in the texts, the model finds nothing.
    """
    def draw(texts: DataFrame, limit: int, label: int = 0) -> list[str]:
        def snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = set()
                for body in batch.column("text").to_pylist():
                    masked = _masked(body, pattern_spans(body))
                    if label and not _SEEDS[label - 1][1].search(masked):
                        continue
                    for region in _regions(masked):
                        if len(region) <= 12:
                            out.add(masked[max(0, region[0][0] - 24):region[-1][1] + 4])
                if label:
                    out = {s for s in out if any(label == kind for r in _regions(s) for _, _, kind in _gold(s, r))}
                yield pa.RecordBatch.from_arrays([pa.array(sorted(out), pa.string())], names=["snippet"])

        return (texts.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
                .mapInArrow(snippets, "snippet string").distinct()
                .orderBy(F.md5("snippet")).limit(limit).toPandas()["snippet"].tolist())

    share = max_texts / max(1, df.count())
    chosen = df.where(F.pmod(F.xxhash64(F.lit("spans"), key), F.lit(1_000_003)) < share * 1_000_003)
    seeded = [s for label in range(1, len(_SEEDS) + 1) for s in draw(df, max_snippets // 4, label)]
    rows = list(dict.fromkeys(seeded + draw(chosen, max_snippets)))[:max_snippets]
    examples = []
    for snippet in sorted(rows, key=lambda s: hashlib.md5(s.encode()).digest()):
        for region in _regions(snippet):
            found, features = SpanModel.segments(snippet, region)
            examples.append((found, features, _gold(snippet, region), len(region)))
    model = SpanModel(np.zeros((len(LEARNED_KINDS) + 1, len(_features("", 0, 0, 1)))))
    model.weights[0, 0] = 1.0
    for epoch in range(epochs):
        for example in examples:
            model.weights += rate / (1 + epoch) * model.gradient(*example)
    return model


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(df: DataFrame, model: SpanModel, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data in every whole text.

    Returns ``key``, the number of spans of each regular kind, ``base_sha256`` (of those
    spans, written ``kind:start:end`` and joined by commas) and ``spans`` (all spans, the
    learned kinds included). Offsets count code points, ends are exclusive. Learned spans never
    overlap regular ones. A null text is empty.
    """
    order = PATTERN_KINDS + LEARNED_KINDS
    names = [*(f"n_{k}" for k in PATTERN_KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body in batch.column(1).to_pylist():
                base = pattern_spans(body)
                spans = base
                if _DIGIT.search(body):
                    masked = _masked(body, base)
                    spans = base + [s for region in _regions(masked) for s in model.decode(masked, region)]
                    spans.sort(key=lambda s: (s[0], order.index(s[2])))
                kinds = [kind for _, _, kind in base]
                rows.append((*map(kinds.count, PATTERN_KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(spans)))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns[:-2], [pa.int64()] * len(PATTERN_KINDS)),
                 *map(pa.array, columns[-2:], [pa.string()] * 2)], names=[key, *names])

    kind = df.schema[key].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in PATTERN_KINDS)
    return df.select(key, F.coalesce(text, F.lit("")).alias("text")).mapInArrow(
        find, f"`{key}` {kind}, {counts}, base_sha256 string, spans string")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document; see ``find_personal_data`` for the columns."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return find_personal_data(docs, train(docs))
