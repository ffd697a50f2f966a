"""Detect credentials in text using regex rules and formats learned from labelled credentials.

The rules require a keyword or a known pattern. Learned formats also detect keys with no surrounding context: each
credential kind is modelled as a probabilistic automaton, and every long token in the corpus is scored by the
log-likelihood ratio of its best format against ordinary text. Scanning does not require a shuffle.
"""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, octet_length, pmod, xxhash64

from towerlake.llm import frames
from towerlake.llm.automata import Automaton
from towerlake.llm.shards import Words, iter_shards

# Each rule is (kind, pattern, minimum length). A span covers the whole match; the minimum length applies to the
# secret itself, which is the pattern's last capture group.
RULES = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
# Widely documented token formats, as (prefix, alphabet, length of the random part).
_BASE62 = string.ascii_letters + string.digits
PUBLISHED_FORMATS = {
    "aws_access_key": ("AKIA", string.ascii_uppercase + "234567", 16),
    "github_token": ("ghp_", _BASE62, 36),
    "gitlab_token": ("glpat-", _BASE62 + "_-", 20),
    "google_api_key": ("AIza", _BASE62 + "_-", 35),
    "npm_token": ("npm_", _BASE62, 36),
    "stripe_key": ("sk_live_", _BASE62, 24),
}
ORDINARY = "ordinary"
LEARNED_FORMAT_KIND = "format"

_CANDIDATE_BYTES = (_BASE62 + "+/_-").encode()
_CANDIDATE_SPLIT_TABLE = bytes(
    byte if byte in _CANDIDATE_BYTES else 0x20 for byte in range(256)
)
_MIN_CANDIDATE_LENGTH = 16
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "bits": pa.float64(),
        "secret_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class SecretFormats:
    """An automaton and minimum example length per credential kind, plus a background automaton for ordinary tokens."""

    kinds: dict[str, tuple[Automaton, int]]
    ordinary: Automaton

    def best(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's most likely kind and its log-likelihood ratio in bits.

        The baseline is the ordinary-token or uniform random model, whichever scores higher.
        """
        uniform_log_prob = -(lengths + 1) * np.log2(len(_CANDIDATE_BYTES) + 1)
        background = np.maximum(
            self.ordinary.log2_likelihoods(data, starts, lengths), uniform_log_prob
        )
        kinds = np.full(len(starts), None, object)
        bits = np.full(len(starts), -np.inf)
        for kind, (automaton, min_length) in self.kinds.items():
            eligible = np.flatnonzero(lengths >= min_length)
            scores = (
                automaton.log2_likelihoods(data, starts[eligible], lengths[eligible])
                - background[eligible]
            )
            kinds[eligible[scores > bits[eligible]]] = kind
            bits[eligible] = np.maximum(bits[eligible], scores)
        return kinds, bits


def label_tokens(docs: DataFrame) -> DataFrame:
    """Extract labelled training examples (``kind``, ``value``) from a corpus.

    Secrets matched by the rules are labelled with the most specific rule. Long tokens without digits, taken from
    texts with no rule matches, are labelled ``ORDINARY``.
    """
    return frames.map_batches(
        frames.select_texts(docs), _label_batches, "kind string, value string"
    )


def infer_formats(
    examples: DataFrame,
    max_examples: int = 1000,
    max_length: int = 256,
    published: bool = True,
) -> SecretFormats:
    """Learn a format for each ``kind`` in ``examples`` from the ``value`` column.

    Up to ``max_examples`` distinct values of at most ``max_length`` bytes are sampled per kind by hash; nulls are
    ignored. If ``published`` is set, synthetic examples are generated for any missing ``PUBLISHED_FORMATS`` kind.
    """
    valid_examples = (
        examples.select("kind", "value")
        .dropna()
        .filter(octet_length("value").between(1, max_length))
    )
    hash_buckets = valid_examples.groupBy(
        "kind", pmod(xxhash64("value"), lit(max_examples))
    )
    by_kind = defaultdict(list)
    for kind, _, value in sorted(
        hash_buckets.agg(min_by("value", xxhash64("value"))).collect()
    ):
        by_kind[kind].append(value.encode())
    for kind, (prefix, alphabet, length) in (
        PUBLISHED_FORMATS.items() if published else ()
    ):
        sample_chars = partial(random.Random(kind).choices, alphabet, k=length)
        by_kind.setdefault(
            kind, [(prefix + "".join(sample_chars())).encode() for _ in range(300)]
        )
    ordinary = Automaton.infer(by_kind.pop(ORDINARY, []))
    return SecretFormats(
        {
            kind: (Automaton.infer(values), min(map(len, values)))
            for kind, values in by_kind.items()
        },
        ordinary,
    )


def find_secrets(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 16.0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: ``kind``, ``start`` and ``end`` in code points, end exclusive.

    An assignment's span starts at its keyword. In every span, the credential itself starts at ``secret_start``.
    Each rule's matches are leftmost and non-overlapping. Candidates for the learned formats are all runs of 16 or
    more letters, digits and ``+/_-``. Those scoring at least ``min_bits`` are added with the kind
    ``LEARNED_FORMAT_KIND``, their ``format`` and their ``bits``. Spans are sorted by start, then by rule, with
    learned formats last. A null or empty text has no spans. Every row, including duplicates, is scanned
    independently and in full. Other columns are ignored.
    """
    span_type = "struct<kind:string,start:long,end:long,format:string,bits:double,secret_start:long>"
    schema = f"doc_id long, spans array<{span_type}>"
    return frames.map_batches(
        frames.select_texts(docs), partial(_scan, formats, min_bits), schema
    )


def _find_rule_matches(
    texts: pa.Array,
) -> Iterator[tuple[int, str, tuple[int, int], str]]:
    """Yield (row, kind, span, secret) for each rule match. An Arrow regex prefilter skips texts with no match."""
    for kind, pattern, min_length in RULES:
        regex = re.compile(pattern, re.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in regex.finditer(texts[row].as_py()):
                if len(match[regex.groups]) >= min_length:
                    yield row, kind, match.span(), match[regex.groups]


def _label_batches(batches) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        matches = list(_find_rule_matches(shard["text"]))
        kinds = {secret: kind for _, kind, _, secret in matches}
        tokens = Words.split(shard["text"], _CANDIDATE_SPLIT_TABLE)
        in_unmatched_doc = ~np.isin(tokens.owners(), [row for row, *_ in matches])
        long_tokens = (
            tokens.spelled()
            .filter(
                in_unmatched_doc
                & (tokens.ends - tokens.starts >= _MIN_CANDIDATE_LENGTH)
            )
            .cast(pa.string())
        )
        kinds = (
            dict.fromkeys(
                long_tokens.filter(
                    pc.match_substring_regex(long_tokens, r"^\D+$")
                ).to_pylist(),
                ORDINARY,
            )
            | kinds
        )
        yield pa.record_batch(
            {
                "kind": pa.array(kinds.values(), pa.string()),
                "value": pa.array(kinds, pa.string()),
            }
        )


def _scan(formats: SecretFormats, min_bits: float, batches) -> Iterator[pa.RecordBatch]:
    for shard in iter_shards(batches):
        spans = [[] for _ in range(shard.num_rows)]
        for row, kind, (start, end), secret in _find_rule_matches(shard["text"]):
            spans[row].append((kind, start, end, None, None, end - len(secret)))

        tokens = Words.split(shard["text"], _CANDIDATE_SPLIT_TABLE)
        lengths = tokens.ends - tokens.starts
        candidates = np.flatnonzero(lengths >= _MIN_CANDIDATE_LENGTH)
        kinds, bits = formats.best(
            tokens.data, tokens.starts[candidates], lengths[candidates]
        )
        is_secret = bits >= min_bits
        secret_indices = candidates[is_secret]
        rows = tokens.bounds.searchsorted(secret_indices, "right") - 1
        starts = tokens.code_points(rows, tokens.starts[secret_indices])
        for row, *span in zip(
            rows,
            starts,
            starts + lengths[secret_indices],
            kinds[is_secret],
            bits[is_secret],
            starts,
        ):
            spans[row].append((LEARNED_FORMAT_KIND, *span))

        sorted_spans = [
            sorted(doc_spans, key=lambda span: span[1]) for doc_spans in spans
        ]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "spans": pa.array(sorted_spans, pa.list_(_SPAN_TYPE)),
            }
        )
