"""Structural detection of private keys and signed JSON Web Tokens (JWTs)."""

from __future__ import annotations

import base64
import json
import re

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_MAX_NESTING = 16
# OID prefixes of password-based encryption schemes: PKCS #5 and PKCS #12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_KEY_NAME = re.compile(rb"(sk-)?(ssh|ecdsa)-[\w@.-]+")
# Signature sizes in bytes for each JWT signing algorithm (RFC 7518, RFC 8037, RFC 8812).
_RSA_SIZES = range(128, 2049, 64)
_SIGNATURE_SIZES = {
    **{"HS256": [32], "HS384": [48], "HS512": [64]},
    **{
        "ES256": [64],
        "ES256K": [64],
        "ES384": [96],
        "ES512": [132],
        "EdDSA": [64, 114],
    },
    **dict.fromkeys(["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], _RSA_SIZES),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64, ignoring any incomplete trailing byte."""
    return base64.urlsafe_b64decode(text[: len(text) - (len(text) % 4 == 1)] + "==")


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the kind and size of the private key at the start of `data`, or None if there is none.

    Public keys and certificates do not match.
    """
    try:
        return (
            _detect_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _detect_der_key(data)
        )
    except ValueError:
        return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the header specifies a known signing algorithm and the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_SIZES.get(algorithm, ())


def _read_bytes(data: bytes, start: int, size: int) -> bytes:
    if start + size > len(data):
        raise ValueError("a length reaches beyond the data")
    return data[start : start + size]


def _parse_der_element(data: bytes, start: int) -> tuple[int, bytes, int]:
    """Parse the DER element at `start` and return its tag, content and end offset."""
    tag, size = _read_bytes(data, start, 2)
    start += 2
    if size & 0x80:
        n_length_bytes = size & 0x7F
        if not 1 <= n_length_bytes <= 4:
            raise ValueError("not a definite length")
        size = int.from_bytes(_read_bytes(data, start, n_length_bytes))
        start = start + n_length_bytes
    return tag, _read_bytes(data, start, size), start + size


def _parse_der_children(content: bytes, depth: int = 0) -> list[tuple[int, bytes]]:
    """Parse child DER elements, recursively validating that they fill their parent's content exactly."""
    if depth > _MAX_NESTING:
        raise ValueError("nested deeper than any key")
    children, offset = [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_children(value, depth + 1)
        children.append((tag, value))
    return children


def _detect_der_key(data: bytes) -> tuple[str, int] | None:
    tag, content, end = _parse_der_element(data, 0)
    if tag != _SEQUENCE or not content:
        return None
    tags, values = zip(*_parse_der_children(content))
    has_version = tags[0] == _INTEGER and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "rsa_private_key", end
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa_private_key", end
    if (
        has_version
        and tags[1:2] == (_OCTETS,)
        and len(values[1]) >= 20
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_private_key", end
    if (
        has_version
        and tags[1:3] == (_SEQUENCE, _OCTETS)
        and _parse_algorithm_oid(values[1])
        and _parse_der_children(values[2])
    ):
        return "pkcs8_private_key", end
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_private_key", end
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, oid, _ = _parse_der_element(identifier, 0)
    return oid if tag == _OBJECT_ID else b""


def _parse_ssh_string(data: bytes, start: int) -> tuple[bytes, int]:
    size = int.from_bytes(_read_bytes(data, start, 4))
    return _read_bytes(data, start + 4, size), start + 4 + size


def _detect_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Match the OpenSSH key layout: cipher, KDF name and options, a key count of 1, public key and private section."""
    cipher, offset = _parse_ssh_string(data, len(_OPENSSH_MAGIC))
    for _ in range(2):
        _, offset = _parse_ssh_string(data, offset)
    n_keys = int.from_bytes(_read_bytes(data, offset, 4))
    public_key, offset = _parse_ssh_string(data, offset + 4)
    private_section, end = _parse_ssh_string(data, offset)
    checkints_valid = len(private_section) >= 8 and (
        cipher != b"none" or private_section[:4] == private_section[4:8]
    )
    key_type_match = _KEY_NAME.fullmatch(_parse_ssh_string(public_key, 0)[0])
    return (
        ("openssh_private_key", end)
        if n_keys == 1 and checkints_valid and key_type_match
        else None
    )
