"""IPv4 and IPv6 address handling, using integer arrays because Spark has no IP address type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_repeat,
    call_function,
    coalesce,
    concat,
    conv,
    format_string,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split_part,
    substring_index,
    transform,
    when,
)

from quayside.functions.arrays import evaluate_once
from quayside.functions.text import is_full_match, tokens

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_IPV6_GROUPS_PATTERN = "(?:[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){0,7})"


def network_of(address: Column, v4_bits: int = 24, v6_bits: int = 48) -> Column:
    """Return an IPv4 or IPv6 address's network in canonical CIDR notation, or null if invalid."""
    octets = _apply_prefix_mask(_parse_ipv4_octets(address), 8, v4_bits)
    groups = _apply_prefix_mask(
        evaluate_once(_normalize_ipv6(address), _parse_ipv6_groups), 16, v6_bits
    )
    return coalesce(
        concat(array_join(octets.cast("array<string>"), "."), lit(f"/{v4_bits}")),
        concat(_format_compressed_ipv6(groups), lit(f"/{v6_bits}")),
    )


def _parse_ipv4_octets(text: Column) -> Column:
    return when(
        is_full_match(text, _IPV4_PATTERN), tokens(text, ".").cast("array<int>")
    )


def _normalize_ipv6(address: Column) -> Column:
    """Strip the zone ID (e.g. %eth0) and convert a trailing IPv4 address to two hex groups."""
    text = regexp_replace(address, r"%[^%/]+\z", "")
    octets = _parse_ipv4_octets(substring_index(text, ":", -1))
    head = regexp_replace(text, r"[^:]*+\z", "")
    hex_address = format_string(
        "%s%02x%02x:%02x%02x", head, *(get(octets, i) for i in range(4))
    )
    return when(octets.isNotNull(), hex_address).otherwise(text)


def _parse_ipv6_groups(text: Column) -> Column:
    head, tail = (
        tokens(split_part(text, lit("::"), lit(part)), ":") for part in (1, 2)
    )
    num_omitted = 8 - size(head) - size(tail)
    has_valid_length = when(text.contains("::"), num_omitted > 0).otherwise(
        num_omitted == 0
    )
    expanded_groups = concat(head, array_repeat(lit("0"), num_omitted), tail)
    return when(
        is_full_match(
            text,
            f"{_IPV6_GROUPS_PATTERN}|{_IPV6_GROUPS_PATTERN}?::{_IPV6_GROUPS_PATTERN}?",
        )
        & has_valid_length,
        transform(expanded_groups, lambda group: conv(group, 16, 10).cast("int")),
    )


def _apply_prefix_mask(parts: Column, part_bits: int, prefix_bits: int) -> Column:
    def clear_host_bits(part: Column, index: Column) -> Column:
        host_bits = greatest(
            least((index + 1) * part_bits - prefix_bits, lit(part_bits)), lit(0)
        )
        return part.bitwiseAND(call_function("shiftleft", lit(-1), host_bits))

    return transform(parts, clear_host_bits)


def _format_compressed_ipv6(groups: Column) -> Column:
    """Format groups per RFC 5952, compressing the first longest run of two or more zero groups."""

    def compress_zeros(text: Column) -> Column:
        longest_run = array_max(regexp_extract_all(text, lit("(?::0){2,}:"), 0))
        compressed = regexp_replace(
            text, concat(lit("^(.*?)"), longest_run), lit("$1::")
        )
        return regexp_replace(coalesce(compressed, text), "^:(?!:)|(?<!:):$", "")

    uncompressed = array_join(transform(groups, lambda group: lower(F.hex(group))), ":")
    return evaluate_once(concat(lit(":"), uncompressed, lit(":")), compress_zeros)
