"""Load BPE vocabularies and split batches of text into pre-tokens, the units within which merges are applied."""

import json
import os
import re
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, normalizers

from docketry.llm.batches import binaries, flatten_bytes, lists

NUM_CODE_POINTS = 0x110000

# Contraction suffixes that the byte-level split pattern keeps together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SPACE_MARK = "▁"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``.

    The file is read on the driver; executors need neither the file nor the tokenizer libraries.
    """
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """A byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library.

    Attributes:
        tokens: the bytes of each token, indexed by id.
        merges: rows of left id, right id, merged id and rank, sorted by rank.
        byte_ids: the token id of each single byte.
        special: a mapping from added tokens, which may appear literally in a text, to their ids.
        classes: the character class of each code point: letter, number, whitespace or other.
    """

    tokens: pa.BinaryArray
    merges: np.ndarray
    byte_ids: np.ndarray
    special: dict[bytes, int]
    classes: np.ndarray

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into special tokens and matches of the byte-level split pattern.

        The pattern matches contractions, runs of one character class with an optional leading space, and runs of
        whitespace. The last character of a whitespace run is split off if more text follows.
        """
        offsets, data = flatten_bytes(texts)
        char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True)).astype(
            np.int32
        )
        text_starts = np.searchsorted(char_offsets, offsets)
        special_spans = np.searchsorted(
            char_offsets, self._special_spans(offsets, data)
        )
        code_points = _code_points(data)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[text_starts] = is_hard_boundary[special_spans.ravel()] = True

        char_classes = self.classes[code_points]
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_boundary[:-2] |= (
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_hard_boundary[1:-1]
        )
        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        starts = np.flatnonzero(is_boundary)
        return lists(
            np.searchsorted(starts, text_starts), binaries(char_offsets[starts], data)
        )

    def symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token offsets and the ids before merging: one per byte, or one per special token."""
        offsets, data = flatten_bytes(pre_tokens)
        ids = self.byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self.special), pa.binary())
        )
        for position in pc.indices_nonzero(special_indices.is_valid()).to_pylist():
            ids[offsets[position]] = self.special[pre_tokens[position].as_py()]
            keep_mask[offsets[position] + 1 : offsets[position + 1]] = False
        return (
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
            ids[keep_mask],
        )

    def _special_spans(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        )
        text_bounds = pairwise(offsets.tolist()) if self.special else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in pattern.finditer(data, start, end)
        ]
        return np.array(spans, np.int32).reshape(-1, 2)


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A SentencePiece BPE vocabulary with byte fallback.

    Attributes:
        merges: rows of left id, right id, merged id and rank; pieces with equal scores have equal ranks.
        byte_ids: the fallback token id of each byte, used for unknown characters.
        character_ids: the token id of each code point, or -1 if it is unknown.
    """

    merges: np.ndarray
    byte_ids: np.ndarray
    character_ids: np.ndarray

    def pre_tokens(self, texts: pa.Array) -> pa.ListArray:
        """Add the model's prefix space to each non-empty text and split before every run of spaces."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        offsets, data = flatten_bytes(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return lists(np.searchsorted(starts, offsets), binaries(starts, data))

    def symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pre-token offsets and the ids before merging: one per known character, otherwise one per byte."""
        offsets, data = flatten_bytes(pre_tokens)
        is_char_start = (data & 0xC0) != 0x80
        char_id_per_byte = self.character_ids[_code_points(data)][
            np.cumsum(is_char_start) - 1
        ]
        is_unknown = char_id_per_byte < 0
        keep_mask = is_char_start | is_unknown
        ids = np.where(is_unknown, self.byte_ids[data], char_id_per_byte)
        return (
            offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets),
            ids[keep_mask],
        )


def load_vocabulary(path: str) -> ByteLevelVocabulary | SentencePieceVocabulary:
    """Load a vocabulary from a ``.model`` or ``.json`` file."""
    return (
        load_sentencepiece_vocabulary(path)
        if path.endswith(".model")
        else load_byte_level_vocabulary(path)
    )


def load_byte_level_vocabulary(path: str) -> ByteLevelVocabulary:
    """Read a tokenizer file. One with steps that would give other ids than plain byte-level BPE is refused."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in spec["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE")

    # The format encodes printable Latin-1 bytes as themselves and maps the rest, in order, to code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {
        256 + position: byte for position, byte in enumerate(remapped_bytes)
    }
    special = {token["content"].encode(): token["id"] for token in spec["added_tokens"]}
    id_to_bytes = {id_: content for content, id_ in special.items()}
    vocab = model["vocab"]
    id_to_bytes |= {
        id_: token.translate(byte_decoder).encode("latin-1")
        for token, id_ in vocab.items()
        if id_ not in id_to_bytes
    }
    byte_to_id = {
        content[0]: id_ for id_, content in id_to_bytes.items() if len(content) == 1
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        (vocab[left], vocab[right], vocab[left + right], rank)
        for rank, (left, right) in enumerate(pairs)
    ]
    return ByteLevelVocabulary(
        tokens=pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        merges=np.array(merges, np.int32).reshape(-1, 4),
        byte_ids=np.array([byte_to_id[byte] for byte in range(256)], np.int32),
        special=special,
        classes=_character_classes(),
    )


def load_sentencepiece_vocabulary(path: str) -> SentencePieceVocabulary:
    """Load a SentencePiece BPE model, rejecting any that normalizes text, lacks byte pieces or merges across words."""
    model = SentencePieceProcessor(model_file=path)
    reserved_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    vocab = {
        model.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
        for id_ in range(model.get_piece_size())
        if not any(check(id_) for check in reserved_checks)
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = " Ａ  ﬁ\n"
    if (
        model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
        or not all(map(model.is_byte, byte_ids))
        or any(" " in piece.lstrip(" ") for piece in vocab)
    ):
        raise ValueError(
            f"{path} is not a word-wise BPE with byte fallback that leaves text as it is"
        )

    scores = {piece: model.get_score(id_) for piece, id_ in vocab.items()}
    ranks = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    merges = [
        (vocab[piece[:split_at]], vocab[piece[split_at:]], id_, ranks[scores[piece]])
        for piece, id_ in vocab.items()
        for split_at in range(1, len(piece))
        if piece[:split_at] in vocab and piece[split_at:] in vocab
    ]
    code_point_to_id = {
        ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1
    }
    character_ids = np.full(NUM_CODE_POINTS, -1, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    return SentencePieceVocabulary(
        np.array(merges, np.int32).reshape(-1, 4),
        np.array(byte_ids, np.int32),
        character_ids,
    )


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


@cache
def _character_classes() -> np.ndarray:
    """Classify code points with the ``tokenizers`` regex engine, whose Unicode version may differ from Python's."""
    all_chars = (
        np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    classes = np.full(NUM_CODE_POINTS, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        matching_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        classes[np.frombuffer(matching_chars.encode("utf-32-le"), np.uint32)] = (
            char_class
        )
    return classes
