"""Distinguish random strings from ordinary identifiers with two character-level Markov models in native Spark SQL."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import let, literal
from docketry.llm.rows import bounded_sample, deterministic_uniform

_CHAR_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CHAR_CLASSES)

# Interpolation weight of the character-class probabilities. This smoothing keeps unseen words from scoring as random.
_CLASS_BLEND_WEIGHT = 0.5

# Words and abbreviations common in identifiers, regardless of the language and script of the surrounding text.
_BUILTIN_WORDS = """
    access account action add address after all application argument array attribute backup before block body buffer
    build byte cache call change check child class client close code column command common config connection content
    context control copy count create current data date default delete description device directory document download
    element empty entry error event exception execute export factory field file filter find first format frame from
    function get global group handler header height helper image index information input instance interface item job key
    label last length level library line link list load local lock log manager map maximum message method model module
    name network next node null number object of offset open option order output package page parameter parent parse
    path position print process property provider query queue range read record reference release remove report request
    resource response result return row schema search select server service session set size source start state status
    stream string support system table target task template test text thread time to type update user utility value
    version view width window with worker write zone
""".split()
_BUILTIN_ABBREVIATIONS = """
    AES128 API ASCII Base64 CPU CRC32 CSV DB HTML HTTP HTTP2 ID Int32 IO IPv4 ISO8601 JSON MD5 PDF SHA1 SHA256 SQL TCP
    UI UInt16 URL UTC UTF8 UTF32 UUID V2 X509 XML
""".split()
_NUM_BUILTIN_PHRASES = 1000

# Timestamp formats used in file names and version strings.
_TIME_FORMATS = (
    "yyyy-MM-dd'T'HH-mm-ss'Z'",
    "yyyyMMdd'T'HHmmss'Z'",
    "yyyy-MM-dd_HH-mm-ss",
    "yyyy/MM/dd/HHmm",
)

# SQL expressions that build an identifier from the columns ``parts`` (lowercase words), ``caps`` (capitalised words),
# ``short`` (two abbreviations), ``number`` and ``instant`` (a timestamp).
_ORDINARY_STYLES = (
    "array_join(parts, '')",
    "array_join(parts, elt(CAST(1 + number % 4 AS INT), '_', '-', '/', '+'))",
    "concat(parts[0], caps[1], caps[2], if(number % 4 = 0, CAST(number % 100 AS STRING), ''))",
    "array_join(caps, elt(CAST(1 + number % 4 AS INT), '', '', '_', '-'))",
    "upper(array_join(parts, if(number % 4 = 0, '', '_')))",
    "if(number % 2 = 0, CAST(number AS STRING), concat_ws('-', parts[0], 1990 + number % 40, number % 13))",
)
# Less common styles, one per phrase: names with abbreviations, timestamps, dunder names or CLI flags, and separators.
_RARE_STYLES = (
    "concat(parts[0], short[0], caps[1], if(number % 2 = 0, short[1], caps[2]))",
    f"date_format(instant, array({', '.join(map(literal, _TIME_FORMATS))})[number % {len(_TIME_FORMATS)}])",
    "if(number % 2 = 0, concat('__', parts[0], '_', parts[1], '__'), concat('--', parts[0], '-', parts[1]))",
    "repeat(substr('--__//+xxXX0', 1 + number % 12, 1), 20)",
)
# Common encodings of the random bytes in ``digest``; ``encoded`` is their Base64 form.
_RANDOM_STYLES = (
    "encoded",
    "translate(encoded, '+/', '-_')",
    "upper(translate(encoded, '+/', ''))",
    "lower(translate(encoded, '+/', ''))",
    "left(hex(digest), 24)",
    "lower(left(hex(digest), 24))",
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log2 likelihood ratios (random vs. ordinary) for each transition between ``ALPHABET`` characters, times 100."""

    centibits: tuple[int, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model from bigram counts in ``samples``, which has a ``token`` string and an ``is_random`` label.

        Nulls and characters outside the alphabet are ignored. Both classes must be present, since the model would
        otherwise silently detect nothing.
        """
        bigrams_expr = (
            f"explode(regexp_extract_all(token, '(?=([{ALPHABET}]{{2}}))')) AS step"
        )
        bigram_counts = (
            samples.selectExpr("is_random", bigrams_expr)
            .groupBy("is_random", "step")
            .count()
            .collect()
        )
        counts_by_label = [
            Counter(
                {bigram: n for label, bigram, n in bigram_counts if label is is_random}
            )
            for is_random in (True, False)
        ]
        if not all(counts_by_label):
            raise ValueError(
                "A model needs both random and ordinary samples of at least two characters"
            )
        random_probs, ordinary_probs = map(_estimate_transition_probs, counts_by_label)
        return cls(
            tuple(
                round(100 * math.log2(p_random / p_ordinary))
                for p_random, p_ordinary in zip(random_probs, ordinary_probs)
            )
        )

    def bits(self, token_expr: str) -> str:
        """Build SQL for the log-likelihood ratio of ``token_expr``, a non-empty string of ``ALPHABET`` characters."""
        lookup_table = (
            f"CAST(split('{' '.join(map(str, self.centibits))}', ' ') AS ARRAY<INT>)"
        )
        char_codes = f"transform(split({token_expr}, ''), letter -> instr('{ALPHABET}', letter) - 1)"
        bigram_scores = f"transform(slice(codes, 2, size(codes)), (code, i) -> {lookup_table}[codes[i] * {len(ALPHABET)} + code])"
        return f"aggregate({let('codes', char_codes, bigram_scores)}, 0L, (total, step) -> total + step) / 100"


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, max_phrases: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples for :meth:`RandomnessModel.fit` when no labelled data is available.

    Ordinary samples are three-word phrases in common naming styles, plus numbers and timestamps. Random samples are
    the phrases' SHA-256 digests in common key encodings. Up to ``max_phrases`` phrases are drawn from up to
    ``max_documents`` texts, so that the corpus's own languages score as ordinary. The rest come from a built-in word
    list, so an empty corpus or one in another script still produces a working model.
    """
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"),
        max_documents,
        deterministic_uniform(str(seed), "doc_id", "text"),
    )
    phrases_expr = r"regexp_extract_all(text, '\\b[A-Za-z]{2,20} [A-Za-z]{2,20} [A-Za-z]{2,20}\\b', 0)"
    phrases = (
        sampled_docs.selectExpr(f"explode({phrases_expr}) AS run")
        .selectExpr("lower(run) AS phrase")
        .distinct()
    )
    sampled_phrases = phrases.orderBy(
        F.expr(f"xxhash64({seed}, phrase)"), "phrase"
    ).limit(max_phrases)
    builtin_phrases = docs.sparkSession.range(_NUM_BUILTIN_PHRASES).selectExpr(
        f"array_join({_sample_words(_BUILTIN_WORDS, 3, 'id')}, ' ')"
    )
    token_parts_df = sampled_phrases.union(builtin_phrases).selectExpr(
        "split(phrase, ' ') AS parts",
        "transform(parts, part -> concat(upper(left(part, 1)), substring(part, 2))) AS caps",
        f"{_sample_words(_BUILTIN_ABBREVIATIONS, 2, 'phrase')} AS short",
        f"shiftrightunsigned(xxhash64(phrase, {seed}), 8) AS number",
        f"timestampadd(SECOND, number DIV 4 % {2**30}, TIMESTAMP_NTZ '2000-01-01') AS instant",
        "unhex(sha2(phrase, 256)) AS digest",
        "left(base64(digest), 42) AS encoded",
    )
    ordinary_styles = (
        *_ORDINARY_STYLES,
        f"elt(1 + pmod(hash(number), {len(_RARE_STYLES)}), {', '.join(_RARE_STYLES)})",
    )
    labelled_styles = [
        *(f"false, {style}" for style in ordinary_styles),
        *(f"true, {style}" for style in _RANDOM_STYLES),
    ]
    return token_parts_df.selectExpr(
        f"stack({len(labelled_styles)}, {', '.join(labelled_styles)}) AS (is_random, token)"
    )


def _sample_words(words: Sequence[str], count: int, seed_expr: str) -> str:
    """Build SQL for an array of ``count`` words, sampled deterministically by hashing ``seed_expr``."""
    words_expr = f"split('{' '.join(words)}', ' ')"
    return f"transform(sequence(1, {count}), turn -> {words_expr}[pmod(hash({seed_expr}, turn), {len(words)})])"


def _estimate_transition_probs(steps: Counter) -> list[float]:
    """Estimate character transition probabilities from bigram counts, interpolated with class-level probabilities."""
    char_to_class = {
        char: char_class for char_class in _CHAR_CLASSES for char in char_class
    }
    char_counts = Counter()
    class_counts = Counter()
    class_bigram_counts = Counter()
    for (prev_char, next_char), count in steps.items():
        char_counts[prev_char] += count
        class_counts[char_to_class[prev_char]] += count
        class_bigram_counts[char_to_class[prev_char], char_to_class[next_char]] += count

    def estimate_prob(prev_char: str, next_char: str) -> float:
        prev_class = char_to_class[prev_char]
        next_class = char_to_class[next_char]
        class_prob = (
            (class_bigram_counts[prev_class, next_class] + 1)
            / (class_counts[prev_class] + len(_CHAR_CLASSES))
            / len(next_class)
        )
        char_prob = (steps[prev_char + next_char] + class_prob) / (
            char_counts[prev_char] + 1
        )
        return _CLASS_BLEND_WEIGHT * class_prob + (1 - _CLASS_BLEND_WEIGHT) * char_prob

    return [
        estimate_prob(prev_char, next_char)
        for prev_char, next_char in product(ALPHABET, repeat=2)
    ]
