"""Regex rules for detecting credentials."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, transform, when

from starmart.llm.arrays import struct_of
from starmart.llm.spans import find_match_spans


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret.

    Attributes:
        kind: The name reported in findings.
        pattern: A Java regular expression. Matches are leftmost and non-overlapping.
        marker: A substring of every match, used as a prefilter. Texts without it skip the regex.
        group: The capture group holding the secret, or 0 for the whole match. It must end where the match ends.
        min_length: The minimum secret length. Matches with a shorter secret are dropped.
        whole_match: Whether a finding covers the whole match, such as a name with its value, or just the secret.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> int:
        """A hash of the rule's fields, which changes whenever the rule does."""
        # Hash ``whole_match`` only when set, for backward compatibility with ledgers written without the field.
        fields = astuple(self) if self.whole_match else astuple(self)[:-1]
        return int.from_bytes(
            hashlib.sha256(repr(fields).encode()).digest()[:8], "big", signed=True
        )

    def findings(self, text: Column) -> Column:
        """Return each secret's ``start``, ``end``, ``kind`` and ``rule_version``, or null if the marker is absent."""
        spans = find_match_spans(
            text, lit(self.pattern), self.group, whole=self.whole_match
        )
        secrets = F.filter(spans, lambda span: length(span["value"]) >= self.min_length)
        rule_fields = {
            "kind": lit(self.kind),
            "rule_version": lit(self.version).cast("long"),
        }
        findings = transform(
            secrets,
            lambda span: struct_of(start=span["start"], end=span["end"], **rule_fields),
        )
        return when(text.contains(self.marker), findings)


# Generic patterns: a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published formats of common keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private-key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        "PRIVATE KEY-----",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    SecretRule("url-password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", "://", group=1),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", "Bearer ", group=1),
    SecretRule(
        "basic-auth", r"Authorization: Basic ([A-Za-z0-9+/]{8,}=*)", ": Basic ", group=1
    ),
    SecretRule("session-access", r"\bASIA[A-Z0-9]{16}\b", "ASIA"),
    SecretRule(
        "storage-key", r"AccountKey=([A-Za-z0-9+/]{40,}=*)", "AccountKey=", group=1
    ),
    SecretRule(
        "github-token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{40,})", "_"
    ),
    SecretRule("gitlab-token", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack-token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe-key", r"\b[sr]k_live_[A-Za-z0-9]{16,}", "k_live_"),
    SecretRule("google-key", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("npm-token", r"\bnpm_[A-Za-z0-9]{36}\b", "npm_"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
