"""SentencePiece text normalisation that tracks the source offset of every output byte."""

from dataclasses import dataclass

import numpy as np

WORD_BOUNDARY_MARKER = "▁"

_SPACE = ord(" ")

# Field numbers from the public SentencePiece model protobuf schema.
_TRAINER, _NORMALISER, _DENORMALISER = 2, 3, 5
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_VARINT = 0
_DELIMITED = 2
_FIXED_SIZES = {1: 8, 5: 4}


@dataclass(frozen=True)
class Normaliser:
    """The normalisation rules that a model applies to text before tokenization."""

    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def of(cls, model: bytes) -> "Normaliser":
        """Parse the rules from a model. Raises `ValueError` if its pieces cannot be aligned."""
        fields = _fields(model)
        trainer_spec, normaliser_spec, denormaliser_spec = (
            _fields(b"".join(fields.get(field_number, [])))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        if (
            not _last_field_value(trainer_spec, _BYTE_FALLBACK, False)
            or _last_field_value(trainer_spec, _SPACE_AS_SUFFIX, False)
            or not _last_field_value(normaliser_spec, _ESCAPE_SPACES, True)
            or _last_field_value(denormaliser_spec, _CHARACTER_MAP, b"")
        ):
            raise ValueError(
                "A model needs byte fallback, leading word marks and no denormaliser"
            )
        return cls(
            _last_field_value(normaliser_spec, _CHARACTER_MAP, b""),
            bool(_last_field_value(normaliser_spec, _DUMMY_PREFIX, True)),
            bool(_last_field_value(normaliser_spec, _SQUEEZE_SPACES, True)),
        )

    def apply(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalise valid UTF-8 and return the bytes and their source offsets, plus an end offset.

        Word boundaries are output as spaces, whether the input had a space or a literal marker.
        """
        starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80).astype(
            np.int32
        )
        end = np.int32(len(text))
        widths = np.diff(starts, append=end)
        if self.character_map:
            text, starts, widths = self._rewrite(text, starts, widths)
        output = np.frombuffer(text, np.uint8)
        alignment = np.repeat(starts, widths)

        if self.squeeze_spaces:
            is_space = output == _SPACE
            # Align the dummy prefix with the first unit that is not a single space.
            space_offsets = alignment[is_space & (np.repeat(widths, widths) == 1)]
            starts = np.setdiff1d(starts, space_offsets, assume_unique=True)
            is_extra = is_space & np.append(True, is_space)[:-1]
            output = output[~is_extra]
            alignment = alignment[~is_extra]
        if self.dummy_prefix and len(starts):
            output = np.append(np.uint8(_SPACE), output)
            alignment = np.append(starts[0], alignment)
        if WORD_BOUNDARY_MARKER.encode() in text:
            output, alignment = _replace_markers_with_spaces(output, alignment)
        length = (
            len(output.tobytes().rstrip(b" ")) if self.squeeze_spaces else len(output)
        )
        return output[:length], np.append(alignment, end)[: length + 1]

    def _rewrite(
        self, text: bytes, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Replace leftmost-longest character map matches. Each becomes one alignment unit."""
        trie_bytes = int.from_bytes(self.character_map[:4], "little")
        trie = np.frombuffer(self.character_map, "<u4", trie_bytes // 4, offset=4)
        lengths, replacement_offsets = _longest_matches(
            trie, np.frombuffer(text, np.uint8), starts
        )
        parts = []
        consumed = 0
        is_unit_start = np.ones(len(starts), bool)
        for i in np.flatnonzero(lengths):
            if is_unit_start[i]:
                offset = 4 + trie_bytes + replacement_offsets[i]
                replacement = self.character_map[
                    offset : self.character_map.index(0, offset)
                ]
                parts += [text[consumed : starts[i]], replacement]
                consumed, widths[i] = starts[i] + lengths[i], len(replacement)
                is_unit_start[i + 1 : np.searchsorted(starts, consumed)] = False
        return (
            b"".join([*parts, text[consumed:]]),
            starts[is_unit_start],
            widths[is_unit_start],
        )


def disable_normaliser(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for text that is already normalised.

    Appending the settings is enough because later protobuf fields override earlier ones.
    """
    tags = (_CHARACTER_MAP << 3 | _DELIMITED, _DUMMY_PREFIX << 3, _SQUEEZE_SPACES << 3)
    overrides = b"".join(bytes([tag, 0]) for tag in tags)
    return model + bytes([_NORMALISER << 3 | _DELIMITED, len(overrides)]) + overrides


def _longest_matches(
    trie: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and value of the longest double-array trie match at each start offset.

    All offsets are searched at once. A trie unit stores its label in the low byte (bit 31 marks a
    value instead) and sets bit 8 if a key ends there. Bits 10 and up hold the offset to its
    children, which is scaled by 256 if bit 9 is set.
    """

    def child_offsets(units: np.ndarray) -> np.ndarray:
        return (units >> 10) << ((units & 0x200) >> 6)

    lengths, values = np.zeros((2, len(starts)), np.int32)
    active = np.arange(len(starts))
    nodes = np.repeat(child_offsets(trie[:1]), len(starts))
    depth = 0
    while len(active):
        positions = starts[active] + depth
        labels = text.take(positions, mode="clip")
        nodes = nodes ^ labels
        has_transition = (positions < len(text)) & (trie[nodes] & 0x800000FF == labels)
        active = active[has_transition]
        nodes = nodes[has_transition]
        depth = depth + 1
        is_terminal = trie[nodes] & 0x100 != 0
        nodes = nodes ^ child_offsets(trie[nodes])
        lengths[active[is_terminal]] = depth
        values[active[is_terminal]] = trie[nodes[is_terminal]] & 0x7FFFFFFF
    return lengths, values


def _replace_markers_with_spaces(
    output: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    is_marker = (
        (output[:-2] == first) & (output[1:-1] == second) & (output[2:] == third)
    )
    marker_starts = np.flatnonzero(is_marker)
    output = output.copy()
    continuation_indices = np.append(marker_starts + 1, marker_starts + 2)
    output[marker_starts] = _SPACE
    return np.delete(output, continuation_indices), np.delete(
        alignment, continuation_indices
    )


def _last_field_value(
    fields: dict[int, list], field_number: int, default: object
) -> object:
    return fields.get(field_number, [default])[-1]


def _fields(message: bytes) -> dict[int, list[int | bytes]]:
    """Parse a protobuf message into lists of values keyed by field number."""
    fields, pos = {}, 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _DELIMITED
                else (_FIXED_SIZES[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields.setdefault(field_number, []).append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
