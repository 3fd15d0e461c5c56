"""Extract candidate secrets and the features used to distinguish real secrets from false positives."""

from __future__ import annotations

import re
import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shelfwise.llm.expressions import let, safe_divide

CONTEXT_CHARACTERS = 48

# Prefixes of well-known API keys, JWTs and private keys.
ISSUER_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN)"

# PEM armour for private keys: the label, optional headers and line breaks (literal or escaped).
PEM_LABEL_PATTERN = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
PEM_HEADER_PATTERN = (
    r"(?:Proc-Type|DEK-Info|Version|Comment|Charset): [^\r\n\\]{0,200}+"
)
LINE_BREAKS_PATTERN = r"(?:\s|\\[nr])++"

# Keywords that precede a credential, and keywords that precede a benign random-looking value.
SECRET_KEYWORD_PATTERN = "pass|pwd|secret|token|key|auth(?!or(?!i[sz]))|bearer|credential|kennwort|contraseña|clave"
BENIGN_KEYWORD_PATTERN = r"commit|revision|sha\d*|md5|hash|checksum|digest|etag|uuid|(?<![a-z])id|version|build|public"

# Identifiers are matched backwards from the assigned value, so matching takes linear time at any length.
IDENTIFIER_CHARS = r"\p{L}\p{M}\p{N}_.\-"
REVERSED_ASSIGNMENT_PATTERN = (
    r"""["']?(?:\s*+[:=]\s*+|\s++(?i:si)\s++|\s++)["']?(?![.-])"""
)
START_SENTINEL = "\0"

# Match URLs, API keys and named secrets inside quotes separately, so the surrounding text cannot hide them.
EMBEDDED_CREDENTIAL_PATTERN = (
    rf"""://|(?<![A-Za-z0-9])(?={ISSUER_PREFIX_PATTERN}(?: |[\w-]{{8}}))"""
    rf"""|(?<![{IDENTIFIER_CHARS}])(?=[{IDENTIFIER_CHARS}]*?(?iu:{SECRET_KEYWORD_PATTERN}))[{IDENTIFIER_CHARS}]++"""
    r"""["']?(?:\s*+[:=]\s*+["']?[^"']{6}|\s++(?i:is\s++)?["']?[\w+/-]{16})"""
)


def _quoted_value_pattern(quote: str) -> str:
    char_pattern = rf"(?:[^{quote}\\\r\n]|\\.|{quote}{quote})"
    prefix_pattern = rf"(?:{ISSUER_PREFIX_PATTERN}(?=[^\s{quote}]*+{quote}))?+"
    return rf"(?<=[:=] ?{quote})(?![,;)]*+\s){prefix_pattern}(?:(?!{EMBEDDED_CREDENTIAL_PATTERN}){char_pattern}){{6,}}+(?={quote})"


# These patterns favour recall over precision. The first matching pattern takes precedence.
CANDIDATE_PATTERNS_BY_TYPE = {
    "private key block, whole or cut off": (
        rf"-----BEGIN {PEM_LABEL_PATTERN}(?:{LINE_BREAKS_PATTERN}{PEM_HEADER_PATTERN}){{0,8}}+"
        rf"(?:[\w+/=\s\\]{{16,}}+-----END {PEM_LABEL_PATTERN}|(?:{LINE_BREAKS_PATTERN}[\w+/=]{{16,}}+)++)"
    ),
    "signed web token": r"(?<![_-])eyJ[\w-]{8,}+\.[\w-]++\.[\w-]++",
    "password in a URL": r"(?<=:)(?<=://[\w.%-]{1,64}:)[^\s@/]{3,}+(?=@)",
    "value in double quotes": _quoted_value_pattern('"'),
    "value in single quotes": _quoted_value_pattern("'"),
    "assigned value": r"""(?<=[:=] ?["']?)(?!//)[^\s"'`,;&<>():=]{6,}+(?:==?+(?![\w"'][\w+/]))?""",
    "long token": (
        rf"(?<![_+/-])(?=[\w+/-]{{16}})(?={ISSUER_PREFIX_PATTERN}|[\w+/-]*?(?:[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]))"
        r"""[\w+/-]++(?:==?+(?![\w"'][\w+/]))?"""
    ),
}
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{'|'.join(CANDIDATE_PATTERNS_BY_TYPE.values())})"
)

SAMPLE_PATH_PATTERN = r"(?i)(?<![a-z])(?:tests?|spec|fixtures?|examples?|samples?|mocks?|docs?|readme|lock|sum)(?![a-z])"
CONFIG_PATH_PATTERN = r"(?i)(?<![a-z])(?:env|config|settings|credentials?|secrets?|deploy|ya?ml|ini|properties)(?![a-z])"

# Words commonly found in placeholders and identifiers.
DICTIONARY = frozenset("""
    access account admin again api app application auth base bearer build cache change client code config
    connection context controller create credential data database default delete demo dummy empty enter
    environ error example expired factory fake false field file foo format get goes handler hash hello here
    hidden http incorrect insert invalid item key list load local login manager master message missing model
    name none null number optional param pass password placeholder private provider public read redacted
    replace request required response sample secret secure server service session set settings string test
    text the this todo token true type undefined unknown update user value variable version word your
    """.split())

CHARACTER_CLASSES = {
    string.ascii_lowercase: "a",
    string.ascii_uppercase: "A",
    string.digits: "0",
}


def split_on_candidates(text: Column) -> Column:
    """Split text into n candidate ``values``, their left contexts (``leads``) and the n + 1 surrounding ``gaps``."""

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return struct(values.alias("values"), gaps.alias("gaps"))

    segments = let(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0), with_gaps)
    return let(
        segments,
        lambda parts: parts.withField(
            "leads", _candidate_prefixes(parts["values"], parts["gaps"])
        ),
    )


def _candidate_prefixes(values: Column, gaps: Column) -> Column:
    """Return each candidate's left context: its full identifier, which may span other candidates, and preceding text."""

    def replace_sentinels(text: Column) -> Column:
        return replace(text, lit(START_SENTINEL), lit("\N{REPLACEMENT CHARACTER}"))

    marked_segments = zip_with(
        gaps,
        values,
        lambda gap, value: concat(
            replace_sentinels(gap), lit(START_SENTINEL), replace_sentinels(value)
        ),
    )
    prefix_pattern = rf"(?s){START_SENTINEL}(?=((?:{REVERSED_ASSIGNMENT_PATTERN}[{IDENTIFIER_CHARS}{START_SENTINEL}]++)?.{{0,{CONTEXT_CHARACTERS}}}))"
    reversed_prefixes = regexp_extract_all(
        reverse(concat_ws("", marked_segments)), lit(prefix_pattern), 1
    )
    return transform(
        reverse(reversed_prefixes),
        lambda prefix: reverse(replace(prefix, lit(START_SENTINEL))),
    )


def candidate_context(segments: Column, index: Column) -> tuple[Column, Column]:
    """Return the left and right context of the candidate at ``index``."""
    return segments["leads"][index], segments["gaps"][index + 1]


def features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Collection[str] = DICTIONARY,
) -> dict[str, Column]:
    """Return a candidate's numeric features by name. Features derived from a null path or context are 0."""
    length = F.length(value)
    char_classes = translate(
        value,
        "".join(CHARACTER_CLASSES),
        "".join(symbol * len(chars) for chars, symbol in CHARACTER_CLASSES.items()),
    )
    dictionary_pattern = (
        "|".join(
            map(re.escape, sorted(dictionary, key=lambda word: (-len(word), word)))
        )
        or "(?!)"
    )
    left_context = lower(right(before, lit(CONTEXT_CHARACTERS)))
    right_context = lower(left(after, lit(CONTEXT_CHARACTERS)))
    identifier = lower(
        reverse(
            regexp_extract(
                reverse(before),
                rf"\A{REVERSED_ASSIGNMENT_PATTERN}([{IDENTIFIER_CHARS}]++)",
                1,
            )
        )
    )
    has_secret_keyword = identifier.rlike(SECRET_KEYWORD_PATTERN)
    # If a secret keyword is present, a benign one must qualify it: public_key and password_hash, but not build_host_password.
    has_benign_qualifier = identifier.rlike(
        rf"(?:{BENIGN_KEYWORD_PATTERN})(?:[_.-]?(?:{SECRET_KEYWORD_PATTERN})|s?\z)"
    )

    def match_ratio(pattern: str) -> Column:
        return safe_divide(
            length - F.length(regexp_replace(value, pattern, "")), length
        )

    feature_columns = {
        "length": length,
        "class_transitions": safe_divide(
            regexp_count(char_classes, lit("a+|A+|0+|[^aA0]+")) - 1, length - 1
        ),
        "repeat_transitions": safe_divide(
            regexp_count(value, lit(r"(.)(?=\1)")), length - 1
        ),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "separator_share": match_ratio("[-_./ ]"),
        "dictionary_coverage": match_ratio(f"(?i){dictionary_pattern}"),
        "issuer_prefix": value.rlike(f"^{ISSUER_PREFIX_PATTERN}"),
        "sample_path": path.rlike(SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(CONFIG_PATH_PATTERN),
        "secret_word_before": has_secret_keyword
        | (left_context.rlike(r"://\S+:\z") & right_context.startswith("@")),
        "harmless_word_before": when(
            has_secret_keyword, has_benign_qualifier
        ).otherwise(identifier.rlike(BENIGN_KEYWORD_PATTERN)),
        "names_another_value": right_context.rlike(r"""^["']?\s*[:=(]"""),
    }
    return {
        name: coalesce(feature.cast("double"), lit(0.0))
        for name, feature in feature_columns.items()
    }
