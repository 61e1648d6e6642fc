"""``str.translate`` tables between bytes (as Latin-1) and byte-level vocabulary characters."""

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

TO_BYTES = dict(
    enumerate((byte for byte in range(256) if byte not in _PRINTABLE), 0x100)
)
FROM_BYTES = {byte: codepoint for codepoint, byte in TO_BYTES.items()}
