"""License detection by phrase matching and an exact set-similarity join of blocks and templates (Xiao et al., 2008).

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased, so punctuation, comment
markers and line breaks are ignored. A *token* is a word bigram. Text blocks start every *stride* words (the length of
the longest template) and hold the tokens that start within two strides, so every notice fits within some block.
*Containment* is the fraction of a template's distinct tokens that appear in a block.

Texts are read once and never shuffled. Only tokens that appear in a template are staged and joined.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.functions.sql import with_columns_once
from docketry.llm.batches import (
    binaries,
    flatten_bytes,
    lists,
    run_offsets,
    sliced_udf,
    split_words,
)
from docketry.llm.license_texts import PHRASES, TEMPLATES, LabeledText
from docketry.llm.rows import sanitize_utf8
from docketry.llm.staging import stage_table

MIN_CONTAINMENT_PERCENT = 85

# Limits the size of the template broadcast, which takes about 50 bytes per word.
MAX_TEMPLATE_WORDS = 1_000_000

_SCAN_RESULT_SCHEMA = """STRUCT<n_words: BIGINT, mentions: ARRAY<STRUCT<word: BIGINT, label: STRING>>,
    blocks: ARRAY<STRUCT<start: BIGINT, tokens: ARRAY<INT>>>>"""

# Lower-cases A to Z and maps non-alphanumeric ASCII characters to spaces.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    "u1",
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LabeledText] = TEMPLATES,
    phrases: Sequence[LabeledText] = PHRASES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score`` for each input row.

    ``mentions`` lists the ``word`` offset and ``label`` of every phrase match, in document order. ``notices`` holds the
    best :func:`find_matching_blocks` match per label, with ties broken by the earliest block. ``labels`` is the sorted
    union of the labels of both, and ``score`` is the highest containment of any notice, or 0 if there is none.

    Texts are scanned in full, regardless of length. A null text has no words. Duplicate rows and rows with a null id
    each get their own result, extra columns are ignored, and an empty input returns no rows.
    """
    lexicon = _Lexicon(templates, phrases)
    scanned_docs = _scan_documents(docs, lexicon)
    notices = (
        _containment_join(scanned_docs, lexicon, min_percent)
        .groupBy("row_no", "label")
        .agg(
            F.expr(
                "max_by(struct(label, start, end, containment), struct(containment, -start)) AS notice"
            )
        )
        .groupBy("row_no")
        .agg(F.expr("sort_array(collect_list(notice)) AS found"))
    )
    return scanned_docs.join(notices, "row_no", "left").selectExpr(
        "doc_id",
        "n_words",
        "mentions",
        "coalesce(found, array()) AS notices",
        "sort_array(array_union(mentions.label, notices.label)) AS labels",
        "coalesce(array_max(found.containment), 0D) AS score",
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LabeledText] = TEMPLATES,
    min_percent: int = MIN_CONTAINMENT_PERCENT,
) -> DataFrame:
    """Return one row per (block, template) pair with a containment of at least ``min_percent``.

    The columns are ``doc_id``, the block's ``start`` and ``end`` word offsets, the ``template`` index in ``templates``,
    its ``label`` and the ``containment``. Nulls and duplicates are handled as in :func:`scan_licenses`.
    """
    lexicon = _Lexicon(templates, phrases=())
    return _containment_join(_scan_documents(docs, lexicon), lexicon, min_percent).drop(
        "row_no"
    )


def _scan_documents(docs: DataFrame, lexicon: "_Lexicon") -> DataFrame:
    scanned = docs.select(
        "doc_id",
        sliced_udf(lexicon.read, _SCAN_RESULT_SCHEMA)(
            F.expr(sanitize_utf8("text"))
        ).alias("reading"),
    )
    # Row numbers only need to be unique, and they are stable once the table is staged.
    return stage_table(
        scanned.selectExpr(
            "monotonically_increasing_id() AS row_no", "doc_id", "reading.*"
        ),
        "license-blocks",
    )


def _containment_join(
    scanned_docs: DataFrame, lexicon: "_Lexicon", min_percent: int
) -> DataFrame:
    """Join blocks to templates on their rarest shared token, ordering tokens by ascending corpus frequency.

    A block that shares ``needed`` tokens with a template must have at least that many in total (length filter). At
    least ``needed`` tokens must also remain from the rarest shared token onward, in both the template (prefix filter)
    and the block (positional filter). This avoids joining on frequent tokens such as "of the" without losing matches.
    """
    if not 0 < min_percent <= 100:
        raise ValueError(
            "The containment threshold must be above 0 and at most 100 percent"
        )
    blocks = scanned_docs.selectExpr("row_no", "doc_id", "n_words", "inline(blocks)")
    ranks = _rank_tokens_by_frequency(blocks, lexicon.token_count)
    template_ranks = [np.sort(ranks[tokens]) for tokens in lexicon.template_tokens]
    min_overlaps = [-(-min_percent * len(tokens) // 100) for tokens in template_ranks]
    columns = {
        "template": range(len(template_ranks)),
        "label": lexicon.template_labels,
        "wanted": template_ranks,
        "needed": min_overlaps,
    }
    templates = scanned_docs.sparkSession.createDataFrame(pa.table(columns))
    prefixes = templates.selectExpr(
        "template",
        "needed",
        "explode(slice(wanted, 1, size(wanted) - needed + 1)) token",
    )

    ranks_expr = f"CAST(split('{' '.join(map(str, ranks))}', ' ') AS ARRAY<INT>)"
    eligible_blocks = blocks.filter(f"size(tokens) >= {min(min_overlaps)}")
    candidates = (
        with_columns_once(
            eligible_blocks,
            ranked=f"sort_array(transform(tokens, token -> {ranks_expr}[token]))",
        )
        .selectExpr("* EXCEPT (tokens)", "posexplode(ranked) AS (place, token)")
        .join(F.broadcast(prefixes), "token")
        .filter("size(ranked) >= needed AND size(ranked) - place >= needed")
        .join(F.broadcast(templates.drop("needed")), "template")
    )
    return (
        with_columns_once(candidates, shared="array_intersect(ranked, wanted)")
        .filter("size(shared) >= needed AND token = array_min(shared)")
        .selectExpr(
            "row_no",
            "doc_id",
            "start",
            f"least(start + {2 * lexicon.stride + 1}, n_words) AS end",
            "template",
            "label",
            "size(shared) / size(wanted) AS containment",
        )
    )


def _rank_tokens_by_frequency(blocks: DataFrame, token_count: int) -> np.ndarray:
    """Rank tokens by the number of blocks containing them, rarest first. Collects one count per token to the driver."""
    frequencies = np.zeros(token_count, np.int64)
    for token, count in (
        blocks.selectExpr("explode(tokens) AS token").groupBy("token").count().collect()
    ):
        frequencies[token] = count
    return np.argsort(np.argsort(frequencies, kind="stable")).astype(np.int32)


class _Lexicon:
    """Assigns integer ids to the words and tokens of the templates and phrases, and encodes texts with those ids."""

    def __init__(
        self, templates: Sequence[LabeledText], phrases: Sequence[LabeledText]
    ):
        offsets, words = _split_normalized_words(
            pa.array([entry.text for entry in (*templates, *phrases)], pa.string())
        )
        self._vocabulary = words.unique()
        encoded_texts = np.split(self._word_numbers(words), offsets[1:-1])
        encoded_templates = encoded_texts[: len(templates)]
        self._phrases = encoded_texts[len(templates) :]
        if min(map(len, encoded_templates), default=0) < 2 or not all(
            map(len, self._phrases)
        ):
            raise ValueError(
                "A scan needs a template; each must have two words, and each phrase one"
            )
        if len(words) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Scan for at most {MAX_TEMPLATE_WORDS} words of templates at a time"
            )
        self._phrase_labels = pa.array(
            [phrase.label for phrase in phrases], pa.string()
        )
        template_bigrams = [
            np.unique(self._pair_numbers(template)) for template in encoded_templates
        ]
        self._pairs = np.unique(np.concatenate(template_bigrams))
        self.token_count = len(self._pairs)
        self.template_tokens = [
            np.searchsorted(self._pairs, bigrams) for bigrams in template_bigrams
        ]
        self.template_labels = [template.label for template in templates]
        self.stride = max(map(len, encoded_templates))

    def read(self, texts: pa.Array) -> pa.StructArray:
        offsets, words = _split_normalized_words(texts)
        # Insert an out-of-vocabulary id after each text so that phrases and tokens cannot span two texts.
        word_ids = np.insert(
            self._word_numbers(words), offsets[1:], len(self._vocabulary)
        )
        text_starts = offsets + np.arange(len(offsets))
        fields = [
            np.diff(offsets),
            self._mentions(word_ids, text_starts),
            self._blocks(word_ids, text_starts),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "mentions", "blocks"])

    def _mentions(self, word_ids: np.ndarray, text_starts: np.ndarray) -> pa.ListArray:
        matches = [np.zeros((0, 2), np.int64)]
        for phrase_id, phrase in enumerate(self._phrases):
            positions = np.flatnonzero(word_ids == phrase[0])
            for offset, word_id in enumerate(phrase):
                positions = positions[word_ids[positions + offset] == word_id]
            matches.append(
                np.column_stack([positions, np.full_like(positions, phrase_id)])
            )
        positions, phrase_ids = np.unique(np.concatenate(matches), axis=0).T
        fields = [
            _to_relative_positions(positions, text_starts),
            self._phrase_labels.take(phrase_ids),
        ]
        return lists(
            np.searchsorted(positions, text_starts),
            pa.StructArray.from_arrays(fields, ["word", "label"]),
        )

    def _blocks(self, word_ids: np.ndarray, text_starts: np.ndarray) -> pa.ListArray:
        bigrams = self._pair_numbers(word_ids)
        positions = np.flatnonzero(np.isin(bigrams, self._pairs))
        tokens = np.searchsorted(self._pairs, bigrams[positions])
        word_offsets = _to_relative_positions(positions, text_starts)
        current_starts = positions - word_offsets % self.stride
        overlapping_starts = np.stack(
            [
                current_starts,
                current_starts - self.stride * (word_offsets >= self.stride),
            ]
        )
        block_starts, tokens = np.divmod(
            np.unique(overlapping_starts * self.token_count + tokens), self.token_count
        )
        token_offsets = run_offsets(block_starts)
        block_starts = block_starts[token_offsets[:-1]]
        fields = [
            _to_relative_positions(block_starts, text_starts),
            lists(token_offsets, tokens.astype(np.int32)),
        ]
        return lists(
            np.searchsorted(block_starts, text_starts),
            pa.StructArray.from_arrays(fields, ["start", "tokens"]),
        )

    def _word_numbers(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
            .astype(np.int64)
        )

    def _pair_numbers(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * (len(self._vocabulary) + 1) + word_ids[1:]


def _split_normalized_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    offsets, data = flatten_bytes(texts)
    return split_words(
        binaries(offsets, _BYTE_NORMALIZATION_TABLE[data]).view(pa.string())
    )


def _to_relative_positions(
    positions: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    return (
        positions
        - text_starts[np.searchsorted(text_starts, positions, side="right") - 1]
    )
