"""DuckDB SQL fragments that state the library's rules independently of Spark.

They build the reference SQL kept beside each query, which the tests run on
DuckDB over the same tables and compare with the Spark result.  Each function
takes SQL expression text and returns SQL expression text.
"""

from __future__ import annotations

TWO_64 = 18446744073709551616
INT64_MAX = 9223372036854775807


def unsigned(v: str) -> str:
    """The 64 bits of a BIGINT read as unsigned, as HUGEINT."""
    return f"(({v})::HUGEINT + CASE WHEN ({v}) < 0 THEN {TWO_64} ELSE 0 END)"


def shard(v: str, shards: str | int) -> str:
    return f"CAST({unsigned(v)} % ({shards}) + 1 AS INTEGER)"


def bucket(v: str, shards: str | int, per_shard: str | int) -> str:
    u = unsigned(v)
    return f"CAST(({per_shard}) * ({u} % ({shards})) + ({u} % (({shards}) * ({per_shard}))) // ({shards}) AS INTEGER)"


def le_hex(v: str, width: int) -> str:
    """Upper-case hex of the low ``width`` bytes of an integer, little-endian."""
    digits = f"right(lpad(hex(({v})::BIGINT), 16, '0'), {2 * width})"
    return (f"array_to_string(list_reverse(list_transform(range(0, {2 * width}, 2), "
            f"lambda i: substring({digits}, i + 1, 2))), '')")


def be_hex(v: str) -> str:
    return f"lpad(hex(({v})::BIGINT), 16, '0')"


def edge_key_hex(shard_expr: str, src: str, edge_type: str, rank: str, dst: str, version: str) -> str:
    return (f"({le_hex(f'(({shard_expr})::BIGINT << 8) | 1', 4)} || {le_hex(src, 8)} || "
            f"{le_hex(f'({edge_type})::BIGINT | 1073741824', 4)} || {le_hex(rank, 8)} || {le_hex(dst, 8)} || "
            f"{be_hex(version)})")


def vertex_key_hex(shard_expr: str, vid: str, tag: str, version: str) -> str:
    return (f"({le_hex(f'(({shard_expr})::BIGINT << 8) | 1', 4)} || {le_hex(vid, 8)} || "
            f"{le_hex(f'({tag})::BIGINT & 3221225471', 4)} || {be_hex(version)})")


def read_le(key: str, offset: int, width: int) -> str:
    """Signed little-endian integer at ``offset`` of a BLOB."""
    hx = f"hex({key})"
    pairs = (f"array_to_string(list_reverse(list_transform(range(0, {2 * width}, 2), "
             f"lambda i: substring({hx}, {2 * offset} + i + 1, 2))), '')")
    return _signed(f"('0x' || {pairs})::UBIGINT::HUGEINT", width)


def read_be(key: str, offset: int, width: int = 8) -> str:
    """Signed big-endian integer at ``offset`` of a BLOB."""
    return _signed(f"('0x' || substring(hex({key}), {2 * offset + 1}, {2 * width}))::UBIGINT::HUGEINT", width)


def _signed(u: str, width: int) -> str:
    top = 1 << (8 * width - 1)
    full = 1 << (8 * width)
    target = "BIGINT" if width == 8 else "INTEGER"
    return f"CAST(CASE WHEN {u} >= {top} THEN {u} - {full} ELSE {u} END AS {target})"


def compact_seconds(t: str) -> str:
    """Epoch seconds of a compact ``yyyyMMddHHmmss`` prefix, null when invalid or before 1970."""

    def field(start: int, default: int) -> str:
        return f"(CASE WHEN length({t}) >= {start} THEN substring({t}, {start}, 2)::INTEGER ELSE {default} END)"

    secs = (f"(epoch(make_date(substring({t}, 1, 4)::INTEGER, 1, 1) + to_months({field(5, 1)} - 1) "
            f"+ to_days({field(7, 1)} - 1))::BIGINT + {field(9, 0)} * 3600 + {field(11, 0)} * 60 + {field(13, 0)})")
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4,14}}') AND substring({t}, 1, 4)::INTEGER >= 1 "
            f"AND {secs} >= 0 THEN {secs} END)")


def compact_version(t: str) -> str:
    return f"({INT64_MAX} - {compact_seconds(t)} * 1000000)"


def integer_text(t: str) -> str:
    """Integer text as a signed 64-bit value (2^63..2^64-1 wrap), null when it is not one."""
    h = f"TRY_CAST({t} AS HUGEINT)"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN CASE "
            f"WHEN {h} BETWEEN -9223372036854775808 AND {INT64_MAX} THEN {h}::BIGINT "
            f"WHEN {h} BETWEEN 9223372036854775808 AND {TWO_64 - 1} THEN ({h} - {TWO_64})::BIGINT END END)")


def coerce_int_text(t: str) -> str:
    """Declared ``int`` coercion of text: null and empty are 0, else :func:`integer_text`."""
    return f"(CASE WHEN {t} IS NULL OR {t} = '' THEN 0 ELSE {integer_text(t)} END)"


_M = 0xC6A4A7935BD1E995
_MASK = TWO_64


def _mul(a: str) -> str:
    """``a * m`` modulo 2^64 for a UBIGINT expression."""
    return f"((({a})::UHUGEINT * {_M}::UHUGEINT) % {_MASK}::UHUGEINT)::UBIGINT"


def _mix(k: str) -> str:
    k1 = _mul(k)
    k2 = f"xor({k1}, {k1} >> 47)"
    return _mul(k2)


def _le_u64(blob: str, start: str, width: str) -> str:
    """Unsigned little-endian value of ``width`` bytes of a BLOB from 0-based ``start``."""
    pairs = (f"array_to_string(list_reverse(list_transform(range(0, {width}), "
             f"lambda j: substring(hex({blob}), 2 * ({start} + j) + 1, 2))), '')")
    return f"(CASE WHEN {width} = 0 THEN 0::UBIGINT ELSE ('0x' || {pairs})::UBIGINT END)"


def _let(value: str, name: str, body: str) -> str:
    """Evaluate ``value`` once and use it as ``name`` inside ``body``."""
    return f"list_transform([{value}], lambda {name}: {body})[1]"


def murmur64a(text: str, seed: int = 0xC70F6907) -> str:
    """Signed 64-bit MurmurHash64A of the UTF-8 bytes of a VARCHAR expression."""
    n = "octet_length(mm_b)"
    h0 = f"xor({seed}::UBIGINT, {_mul(f'{n}::UBIGINT')})"
    blocks = f"list_transform(range(0, {n} // 8), lambda mm_k: {_mix(_le_u64('mm_b', 'mm_k * 8', '8'))})"
    folded = f"list_reduce(list_prepend({h0}, {blocks}), lambda mm_h, mm_x: {_mul('xor(mm_h, mm_x)')})"
    rem = f"({n} % 8)"
    tail = _le_u64("mm_b", f"({n} // 8) * 8", rem)
    with_tail = _let(folded, "mm_f", f"CASE WHEN {rem} > 0 THEN {_mul(f'xor(mm_f, {tail})')} ELSE mm_f END")
    final = _let(with_tail, "mm_t", _let(_mul("xor(mm_t, mm_t >> 47)"), "mm_u", "xor(mm_u, mm_u >> 47)"))
    signed = _let(final, "mm_r", f"CASE WHEN mm_r >= 9223372036854775808 THEN (mm_r::HUGEINT - {TWO_64})::BIGINT "
                                 f"ELSE mm_r::BIGINT END")
    return f"(CASE WHEN {text} IS NULL THEN NULL ELSE {_let(f'encode({text})', 'mm_b', signed)} END)"
