"""Read tokenizer files and map their token IDs to bytes."""

from __future__ import annotations

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_tokenizer(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, or ``default_name`` in ``TOKENIZER_DIR`` if no path is given."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def byte_level_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return token bytes by ID. Visible Latin-1 bytes are stored as is, the rest from U+0100 up."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    remapped = [byte for byte in range(256) if byte not in printable]
    byte_decoder = {256 + i: byte for i, byte in enumerate(remapped)}
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    return [
        id_to_token.get(token_id, "")
        .translate(byte_decoder)
        .encode("latin-1", "replace")
        for token_id in range(max(id_to_token) + 1)
    ]


def piece_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """Return piece bytes by ID, with U+2581 as a space. Control and unknown pieces are empty."""

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        is_special = processor.is_control(piece_id) or processor.is_unknown(piece_id)
        return b"" if is_special else piece.replace("▁", " ").encode()

    return [decode_piece(piece_id) for piece_id in range(len(processor))]
