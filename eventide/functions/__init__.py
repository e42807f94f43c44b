"""Column expressions shared by the operators."""
from eventide.functions.money import cents, from_cents, revenue, safe_ratio
from eventide.functions.signing import hmac_sha256_hex, signature_matches
from eventide.functions.timefmt import epoch_seconds, format_iso_time, parse_iso_time

__all__ = [
    "cents",
    "epoch_seconds",
    "format_iso_time",
    "from_cents",
    "hmac_sha256_hex",
    "parse_iso_time",
    "revenue",
    "safe_ratio",
    "signature_matches",
]
