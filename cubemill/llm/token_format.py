"""Binary token file format that training code can decode using only NumPy.

Token ids are mapped to frequency ranks and encoded with Stream VByte (Lemire et al., 2018): each
rank takes one to four bytes, and the lengths of four ranks are packed into a control byte stored
separately from the data. All integers are little-endian. The file layout is:

- an 8-byte magic number, then the 64-bit document count;
- the document ids (64 bits each), token counts (64 bits each) and null flags (one byte each, 1 if
  the document id is null);
- the control bytes, with two bits per rank storing its byte length minus one, lowest bits first;
- the data bytes, with the last group zero-padded to four ranks.
"""

from dataclasses import dataclass

import numpy as np

_MAGIC = b"RANKVB01"
_SHIFTS = np.arange(0, 8, 2)

# Maps each control byte to a mask of which of the 16 bytes in its four 32-bit ranks are stored.
_IS_STORED = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)

_GROUPS_PER_BATCH = 2**14


@dataclass(frozen=True)
class TokenFile:
    """Concatenated tokenized documents, where document i spans ``lengths[i]`` of the ``ids``."""

    doc_ids: list[int | None]
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self, id_to_rank: np.ndarray) -> bytes:
        sections = [
            np.array(
                [len(self.doc_ids), *(doc_id or 0 for doc_id in self.doc_ids)], "<i8"
            ),
            self.lengths.astype("<i8"),
            np.array([doc_id is None for doc_id in self.doc_ids], np.uint8),
            *pack(id_to_rank.take(self.ids)),
        ]
        return b"".join([_MAGIC, *(section.tobytes() for section in sections)])

    @classmethod
    def from_bytes(cls, content: bytes, rank_to_id: np.ndarray) -> "TokenFile":
        if content[:8] != _MAGIC:
            raise ValueError("not a token file")
        n_docs = int.from_bytes(content[8:16], "little")
        raw_doc_ids, lengths = np.frombuffer(content, "<i8", 2 * n_docs, 16).reshape(
            2, n_docs
        )
        n_tokens = int(lengths.sum())
        payload = np.frombuffer(content, np.uint8, offset=16 + 16 * n_docs)
        is_null, control, data = np.split(
            payload, [n_docs, n_docs + (n_tokens + 3) // 4]
        )
        doc_ids = [
            None if null else doc_id
            for doc_id, null in zip(raw_doc_ids.tolist(), is_null)
        ]
        return cls(doc_ids, lengths, rank_to_id.take(unpack(control, data)[:n_tokens]))


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit values as Stream VByte control bytes and data bytes."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    control = np.zeros(len(groups), np.uint8)
    data = [np.zeros(0, np.uint8)]
    for batch in _parts(len(groups)):
        extra_bytes = sum((groups[batch] >= 256**n).view(np.uint8) for n in (1, 2, 3))
        control[batch] = sum(extra_bytes[:, i] << 2 * i for i in range(4))
        data.append(
            groups[batch].view(np.uint8).take(_stored_byte_indices(control[batch]))
        )
    return control, np.concatenate(data)


def unpack(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode four values per control byte, using a lookup table to position the data bytes."""
    groups = np.zeros((len(control), 16), np.uint8)
    offset = 0
    for batch in _parts(len(groups)):
        byte_indices = _stored_byte_indices(control[batch])
        if offset + len(byte_indices) > len(data):
            raise ValueError("the token data are cut short")
        groups[batch].ravel()[byte_indices] = data[offset : offset + len(byte_indices)]
        offset += len(byte_indices)
    return groups.view("<u4").ravel()


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_IS_STORED.take(control, axis=0))


def _parts(n_groups: int) -> list[slice]:
    """Return slices that split the groups into batches small enough for the CPU cache."""
    return [
        slice(start, start + _GROUPS_PER_BATCH)
        for start in range(0, n_groups, _GROUPS_PER_BATCH)
    ]
