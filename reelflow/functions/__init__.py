"""Column-level helpers: JSON decoding, instants and message encoding."""

from reelflow.functions.instants import format_instant, is_instant, parse_instant
from reelflow.functions.json_fields import decode_json
from reelflow.functions.messages import instant_text, json_object

__all__ = ["decode_json", "format_instant", "instant_text", "is_instant", "json_object", "parse_instant"]
