"""Detect and redact secrets with regex patterns and a randomness model, using only built-in Spark functions."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import with_columns_once, let, literal
from docketry.llm.randomness import RandomnessModel
from docketry.llm.rows import pack_rows, unpack_rows, sanitize_utf8

RANDOM_KIND = "random"
MIN_BITS = 12.0


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a secret if it satisfies the SQL predicate built by ``accepts``.

    The group must extend to the end of the match.
    """

    pattern: str
    group: int = 0
    accepts: Callable[[str], str] = lambda value: "true"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        accepts=lambda value: f"length({value}) >= 8",
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}"),
    "hex": SecretPattern("[0-9a-f]{32,}"),
}
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{16,}"

_PREFIX_SUM_BLOCK_SIZE = 128


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with each secret's ``kind``, ``start`` and exclusive ``end``, in code points.

    Each pattern in ``BASE_SECRET_PATTERNS`` contributes its leftmost non-overlapping matches. The ``random`` kind adds
    every token of 16 or more characters that ``model`` scores as at least 2^``min_bits`` times more likely to be
    random than ordinary text. Secrets of different kinds may overlap; they are sorted by start, then by pattern order.
    An assignment's span covers its value, or, with ``whole_matches``, everything from its name to the end of its value.

    Each row is scanned independently, without truncation or a shuffle, so duplicate rows get identical results. Null
    and empty texts have no secrets, and empty input produces empty output.
    """
    return unpack_rows(_scan_documents(docs, model, min_bits, whole_matches), "secrets")


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace every span of ``text`` detected by :func:`find_secrets` with ``placeholder``, keeping rows and columns.

    Overlapping or adjacent secrets share one placeholder. Null texts and texts without secrets are unchanged.
    """
    # With starts and ends sorted independently, the n-th end and the next start bound the gap between secrets, if any.
    starts = "concat(sort_array(secrets.start), array(length(text)))"
    ends = "concat(array(0), sort_array(secrets.end))"
    gaps = f"""filter(zip_with({ends}, {starts}, (low, high) -> struct(low AS low, high AS high)),
        (gap, i) -> gap.low < gap.high OR i IN (0, size(secrets)))"""
    # UTF-32 is fixed-width, so slicing costs O(length), not O(offset). The dot prefix preserves a leading BOM.
    gap_bytes = "substring(wide, 4 * gap.low + 1, 4 * (gap.high - gap.low))"
    segments = f"transform({gaps}, gap -> substring(decode(concat(encode('.', 'UTF-32'), {gap_bytes}), 'UTF-32'), 2))"
    redacted = let(
        "wide",
        "encode(text, 'UTF-32')",
        f"array_join({segments}, {literal(placeholder)})",
    )
    text = F.expr(f"if(size(secrets) = 0, row.text, {redacted})")
    return unpack_rows(
        _scan_documents(docs, model, min_bits).select(
            F.col("row").withField("text", text).alias("row")
        )
    )


def _scan_documents(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float,
    whole_matches: bool = False,
) -> DataFrame:
    secrets = _build_secrets_expr(model, min_bits, whole_matches)
    return with_columns_once(
        pack_rows(docs, text=f"coalesce({sanitize_utf8('text')}, '')"), secrets=secrets
    )


def _build_secrets_expr(
    model: RandomnessModel, min_bits: float, whole_matches: bool
) -> str:
    patterns = BASE_SECRET_PATTERNS | {
        RANDOM_KIND: SecretPattern(
            _LONG_TOKEN_PATTERN,
            accepts=lambda value: f"{model.bits(value)} >= {min_bits}",
        )
    }
    span_exprs = (
        _build_spans_expr(rule, kind_index, whole_matches)
        for kind_index, rule in enumerate(patterns.values())
    )
    spans = f"sort_array(concat({', '.join(span_exprs)}))"
    kind_name = f"array({', '.join(map(literal, patterns))})[span.number]"
    return f"transform({spans}, span -> struct({kind_name} AS kind, span.start AS start, span.end AS end))"


def _build_spans_expr(rule: SecretPattern, kind_index: int, whole_matches: bool) -> str:
    """Build the SQL expression for the spans matched by one pattern.

    Spark does not expose match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """
    pattern = literal(rule.pattern)
    lengths = f"""transform(regexp_extract_all(text, {pattern}, {rule.group}),
        value -> if({rule.accepts("value")}, length(value), 0))"""
    if whole_matches and rule.group:
        full_matches = f"regexp_extract_all(text, {pattern}, 0)"
        full_lengths = f"zip_with(widths, {full_matches}, (width, hit) -> if(width > 0, length(hit), 0))"
        lengths = let(
            "widths", lengths, f"if(array_max(widths) > 0, {full_lengths}, widths)"
        )
    end_deltas = f"""zip_with(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),
        (gap, hit) -> length(gap) + coalesce(length(hit), 0))"""
    spans = f"""zip_with(lengths, {_prefix_sums(end_deltas)},
        (width, stop) -> struct(stop - width AS start, {kind_index} AS number, stop AS end))"""
    accepted_spans = f"if(array_max(lengths) > 0, filter({spans}, span -> span.start < span.end), array())"
    return let("lengths", lengths, accepted_spans)


def _prefix_sums(array_expr: str) -> str:
    """Build the SQL expression for the prefix sums of an array.

    Appending to an array copies it, so the sums are computed in blocks to avoid quadratic time with many matches.
    """
    block = f"""aggregate(slice(numbers, first, {_PREFIX_SUM_BLOCK_SIZE}), array(element_at(element_at(blocks, -1), -1)),
        (sums, number) -> array_append(sums, element_at(sums, -1) + number), sums -> slice(sums, 2, size(sums)))"""
    blocks = f"""aggregate(sequence(1, size(numbers), {_PREFIX_SUM_BLOCK_SIZE}), array(array(0)),
        (blocks, first) -> array_append(blocks, {block}))"""
    return let("numbers", array_expr, f"slice(flatten({blocks}), 2, size(numbers))")
