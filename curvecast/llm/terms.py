"""Terms of a text as UTF-8 bytes: runs of letters (on request digits too) and of anything outside ASCII, A-Z lower-cased."""

from __future__ import annotations


def term_bytes(digits: bool) -> bytes:
    """For every byte what it stands for in a term: itself, its lower-case letter, or a blank that ends the term."""
    return bytes(b if b > 127 or (digits and chr(b).isdigit()) else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def terms_of(text: bytes | None, table: bytes) -> list[bytes]:
    """All terms of a text in order, repeats included; a null text has none."""
    return (text or b"").translate(table).split()
