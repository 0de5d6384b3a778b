"""Regex patterns that match candidate secrets, and the features used to classify them. All run in Spark SQL."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Publicly documented prefixes of access keys, tokens and key files.
ISSUER_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "hf_",
    "npm_",
    "pypi-",
    "sk-",
    "sk_live_",
    "rk_live_",
    "xoxb-",
    "xoxp-",
    "-----BEGIN",
)
# Substrings that are common in names, placeholders and keyboard sequences, but occur in random keys only by chance.
DICTIONARY = (
    "0000",
    "1234",
    "5678",
    "abcd",
    "access",
    "account",
    "admin",
    "api",
    "app",
    "auth",
    "build",
    "change",
    "client",
    "code",
    "config",
    "data",
    "default",
    "demo",
    "dummy",
    "efgh",
    "enter",
    "env",
    "error",
    "example",
    "factory",
    "fake",
    "false",
    "file",
    "for",
    "get",
    "handler",
    "here",
    "hidden",
    "index",
    "insert",
    "key",
    "lib",
    "list",
    "local",
    "main",
    "manager",
    "name",
    "none",
    "null",
    "page",
    "pass",
    "password",
    "path",
    "placeholder",
    "private",
    "public",
    "redacted",
    "replace",
    "request",
    "required",
    "sample",
    "secret",
    "server",
    "service",
    "set",
    "share",
    "string",
    "test",
    "the",
    "this",
    "todo",
    "token",
    "true",
    "type",
    "user",
    "usr",
    "value",
    "with",
    "xxxx",
    "your",
)
# Context keywords that indicate a credential, a harmless identifier and an example, respectively.
CREDENTIAL_WORDS = (
    "(?<![a-z])(?:auth|pass)(?![a-z])|basic|bearer|credential|identified by|key(?![a-z])|passphrase|passw|pwd|secret"
    "|token"
)
IDENTIFIER_WORDS = "base64|checksum|commit|digest|etag|guid|hash|id|integrity|md5|revision|sha[0-9]*|uuid|version"
EXAMPLE_WORDS = "demo|dummy|e\\.g\\.|fake|for example|placeholder|sample|such as"
# Keywords that can precede a credential without an assignment: in prose, as an option, in a tag or as an argument.
# "Secret" and "token" are also adjectives, so as standalone words they only match when followed by "is".
SECRET_CUE_WORDS = r"api.?key|identified by|passphrase|passwd|password|\S(?:secret|token)|(?:secret|token)(?= is )"
# Path patterns for sample files, checksum lists and config files.
SAMPLE_PATHS = "(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|readme|samples?|specs?|tests?|tutorials?)(?![a-z])"
CHECKSUM_PATHS = "[.-]lock|\\.sum$|\\.min\\.js$|\\.map$|\\.svg$"
SETTINGS_PATHS = "\\.env|config|credential|deploy|secret|settings"

CONTEXT_CHARS = 48

_PEM_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY[A-Z ]{0,10}-----(?:(?:\s|\\n)*+[A-Za-z0-9+/=]{16,}+)*+"
    r"(?:(?:[\sA-Za-z0-9+/=]|\\n){0,40}+-----END [A-Z ]{11,51}-----)?"
)
_URL_PASSWORD_PREFIX = r"://[^\s:/@]{0,64}+:"
_USER_PASSWORD_PREFIX = r"(?:-u|--user) [^\s:]+:"
_ASSIGNMENT = r"""[:=](?!//)[=>]?+[ \t]{0,16}+(?:\\?["'])?+"""
_QUOTED_CHARACTER = r"""(?:(?!://|[&,;]\w+[:=]|\\")[^\s"'])"""
_QUOTED_VALUE = rf"""(?<=["']){_QUOTED_CHARACTER}{{6,}}+"""
_BARE_VALUE = r"""(?:(?!://|&\w+=)[^\s"',;]){6,}+"""
_ISSUER_PREFIX_PATTERN = "|".join(ISSUER_PREFIXES)
_AFTER_CREDENTIAL = rf"""(?=[:=])(?<=(?i:{CREDENTIAL_WORDS})\w{{0,{CONTEXT_CHARS}}}\\?["']?[ \t]{{0,16}})"""
# Leading brackets, punctuation, a nested key or an auth scheme such as "Basic" must stay in the context, not the value.
_NO_PREAMBLE = (
    r"""(?![()\[\]{},;]++(?![^\s"'])|[^\w\s"']++[\s"']\W*+[\w+/-]{16}|[(\[{]?[A-Za-z_-]++["']?[ \t]*+[:=]>?[\s"']"""
    rf"|(?i:{CREDENTIAL_WORDS})\s)"
)
# A comma or semicolon is part of the value unless it is trailing or is followed by another setting or key.
_INNER_SEPARATOR = rf"""[,;]++(?![\s"']|$|[\w.-]++[:=]|[A-Z][a-z]++(?: [A-Za-z]++){{1,2}}=|{_ISSUER_PREFIX_PATTERN})"""
_INNER_QUOTE = r"""(?<![(\[{<:=+"'])["'](?=\w)(?![\w+/-]{16})"""
_CREDENTIAL_VALUE = (
    rf"""{_NO_PREAMBLE}(?:(?<=["']){_QUOTED_CHARACTER}++(?!://|[&,;])"""
    rf"""|(?:(?!://|&\w+=|\\")(?:[^\s"',;]|{_INNER_SEPARATOR}|{_INNER_QUOTE}))++(?!://))"""
)
_CUE_SEPARATOR = r"""(?: (?:is )?+|[>(]|["'], ?+)["']?+"""
_VALUE_AFTER_CUE = (
    r"(?!-|\p{L}\p{Ll}*+\p{P}{0,2}+(?!\S))"
    rf"""{_NO_PREAMBLE}(?:[^\s"'(),:;<=>\\]|{_INNER_SEPARATOR})++(?!["']?[ \t]{{0,16}}+[:=])"""
)
_START_OF_LONG_TOKEN = r"(?<![\w+/-])(?=[\w+/-]{16})"
_TOKEN = r"[\w+/-]++(?:\.[\w-]{16,}+)*+={0,2}"
_PLAIN_WORD_OR_NAME = r"""[A-Z]?[a-z]*+(?![\w+/-])|[A-Za-z_-]++["']?[ \t]{0,16}+[:=]"""

# Deliberately broad: matches key files, passwords in URLs, any assigned value, and any token other than a plain word
# that is long or follows a cue word. Values after a credential keyword can have any length. Lookbehind is slow, so
# it only runs where an assignment or cue separator could start.
CANDIDATE_PATTERN = "|".join(
    [
        _PEM_PRIVATE_KEY,
        _URL_PASSWORD_PREFIX + r"[^\s/@]++(?=@)",
        _AFTER_CREDENTIAL + _ASSIGNMENT + _CREDENTIAL_VALUE,
        f"{_ASSIGNMENT}(?:{_QUOTED_VALUE}|{_BARE_VALUE})",
        f"(?={_CUE_SEPARATOR}{_VALUE_AFTER_CUE})(?<=(?i:{SECRET_CUE_WORDS})){_CUE_SEPARATOR}{_VALUE_AFTER_CUE}",
        rf"{_START_OF_LONG_TOKEN}(?:(?!{_PLAIN_WORD_OR_NAME})|(?={_ISSUER_PREFIX_PATTERN})){_TOKEN}",
    ]
)
# Matches the part of a candidate that precedes its value.
CANDIDATE_PREFIX_PATTERN = f"^(?:{_URL_PASSWORD_PREFIX}|{_ASSIGNMENT}|{_CUE_SEPARATOR})"


def build_candidate_features(
    path: Column,
    before: Column,
    value: Column,
    after: Column,
    dictionary: Iterable[str] = DICTIONARY,
) -> dict[str, Column]:
    """Build numeric feature columns from a candidate's value, its surrounding text and its document path."""
    length = F.greatest(F.length(value), F.lit(1))
    path = F.lower(path)
    before = F.lower(before)
    after = F.lower(after)

    def match_ratio(text: Column, pattern: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    features = {
        "length": length,
        "transitions": (
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) - 1
        )
        / length,
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(16)),
        "digits": match_ratio(value, "[0-9]+"),
        "capitals": match_ratio(value, "[A-Z]+"),
        "hexadecimal": match_ratio(value, "[0-9a-fA-F]+"),
        "dictionary_coverage": match_ratio(F.lower(value), dictionary_pattern),
        "issuer_prefix": value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        "is_reference": value.rlike(r"^[$<{%\[]|^[\w.]+[(\[]"),
        "sample_path": path.rlike(SAMPLE_PATHS),
        "checksum_path": path.rlike(CHECKSUM_PATHS),
        "settings_path": path.rlike(SETTINGS_PATHS),
        "credential_before": before.rlike(
            rf"(?:(?:{CREDENTIAL_WORDS})\w*\W*(?:is\W+)?|{_URL_PASSWORD_PREFIX}|{_USER_PASSWORD_PREFIX})$"
        ),
        "identifier_before": before.rlike(rf"(?<![a-z])(?:{IDENTIFIER_WORDS})\W*$"),
        "illustration_nearby": F.concat_ws(" ", before, after).rlike(EXAMPLE_WORDS),
    }
    return {name: column.cast("double") for name, column in features.items()}
