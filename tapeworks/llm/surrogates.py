"""Pseudonymize personal data with keyed surrogates, using only built-in Spark functions.

Surrogates are format-preserving. Digits stay digits, and letters keep their script, case and vowel
or consonant class. Card numbers and IBANs have valid checksums, and addresses are well-formed. A
listed given name maps to another of the same script and gender, a learned one gets a suffix for its
gender, and a surname keeps its gendered suffix.

Each entity maps to one surrogate across the corpus, regardless of formatting. Surrogates are unique
and never collide with real values in the corpus, except that listed given names and initials are
permuted among themselves. Anyone with the key can test guesses, so keep it and query plans secret.
"""

import hashlib
import hmac
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    greatest,
    initcap,
    inline,
    left,
    lit,
    lpad,
    map_from_entries,
    min_by,
    overlay,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    size,
    split,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tapeworks.functions.logic import let
from tapeworks.llm import personal_data, person_names
from tapeworks.llm.corpus import DOC_KEY, doc_key_columns, select_keyed_rows
from tapeworks.scaling.lookup import salted_join
from tapeworks.scaling.rows import with_costly_columns
from tapeworks.session import get_shuffle_partitions
from tapeworks.storage.scratch import stage

# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    "[αεηιουωάέήίόύώ]": "αεηιοω",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمن",
    r"\p{IsHebrew}": "בגדהזחטלמנסקרשת",
    r"\p{IsDevanagari}": "कगचजतदनपबमरलवसह",
    r"\p{IsHan}": "王李张刘陈杨黄赵周吴明华文平安东",
    r"\p{IsHiragana}": "あかきさしたなのはまみやゆらりわ",
    r"\p{IsKatakana}": "アカキサシタナノハマミヤユラリワ",
    r"\p{IsHangul}": "김이박최정민서준지현수영우진하은",
    r"\p{L}": "bcdfghjklmnprstvwz",
}
# Surname suffixes that indicate gender.
_GENDERED_SUFFIX_PATTERN = (
    r"(?<=..)(?:[оеё]ва?|ина?|ский|ская|[oe]va?|sk[ia]|[οό]ς|[ηή]ς?|[αά]ς|ο[υύ])$"
)
# (female, male) suffixes for generated given names, by script.
_GIVEN_NAME_SUFFIXES = {
    "Latin": ("a", "o"),
    "Cyrillic": ("а", "ий"),
    "Greek": ("α", "ος"),
}
# Values of these kinds are permuted among themselves, so they need no generated surrogates.
_PERMUTED_KINDS = ["listed_name", "initial"]
# Matches every mention, plus capitalized words that turn out not to be names.
_MENTION_CANDIDATE_PATTERN = personal_data.with_word_boundaries(
    f"{personal_data.IDENTIFIER_PATTERN}|{person_names.NAME_WORD_PATTERN}"
)
_FULL_IDENTIFIER_PATTERN = f"^(?:{personal_data.IDENTIFIER_PATTERN})$"
# After this many collisions, a format is considered exhausted and longer surrogates are allowed.
_STRICT_ATTEMPTS = 16
_ATTEMPTS_PER_ROUND, _MAX_ROUNDS = 8, 32


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and replacement count ``n_replaced``.

    Replaces email and IP addresses, phone, card, bank and national id numbers, secrets and names
    detected by ``person_names``, in texts of any length. If a document names a person, standalone
    uses of the given name or surname are replaced too. Other text is unchanged, and null text stays
    null. Duplicate rows get the same result, and null ids are treated like any other id.
    """
    return _pseudonymize_texts(docs, key).select("row.doc_id", "text", "n_replaced")


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` with surrogates, preserving all rows and columns.

    ``n_chars``, if present, is recomputed for rows whose text changes. Other rows are unchanged.
    """
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = when(col("n_replaced") > 0, updated_row).otherwise(col("row"))
    return _pseudonymize_texts(docs, key).select(inline(array(row)))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``).

    Candidates are generated from the key in rounds. Those that collide with a real value or an
    assigned surrogate are rejected. If several entities generate the same candidate, it goes to the
    one with the lowest (``attempt``, ``identity``).
    """
    entity_cols = ["kind", "identity"]
    surrogate_cols = ["kind", "surrogate"]
    real_values = pending = stage(entities.select(*entity_cols).distinct())
    assigned, attempts = real_values.withColumn("surrogate", col("identity")).limit(
        0
    ), [0]
    n_partitions = get_shuffle_partitions(entities.sparkSession)
    for _ in range(_MAX_ROUNDS):
        accepted = stage(
            _generate_candidates(
                pending.repartition(n_partitions, *entity_cols), attempts, key
            )
            .join(
                real_values.toDF(*surrogate_cols).union(
                    assigned.select(*surrogate_cols)
                ),
                surrogate_cols,
                "left_anti",
            )
            .groupBy(*surrogate_cols)
            .agg(F.min(struct("attempt", "identity")).alias("claim"))
            .groupBy("kind", "claim.identity")
            .agg(min_by("surrogate", "claim.attempt").alias("surrogate"))
        )
        assigned = assigned.union(accepted)
        pending = stage(pending.join(accepted, entity_cols, "left_anti"))
        if pending.isEmpty():
            return assigned
        attempts = [attempts[-1] + 1 + step for step in range(_ATTEMPTS_PER_ROUND)]
    raise RuntimeError(
        "the corpus holds too many entities of one format to keep them distinct"
    )


def _pseudonymize_texts(docs: DataFrame, key: str) -> DataFrame:
    text = col("row.text")
    replacements = col("swaps")
    matches = regexp_extract_all(text, lit(_MENTION_CANDIDATE_PATTERN), 0)
    rows = select_keyed_rows(docs).join(
        _build_replacement_maps(docs, key), DOC_KEY, "left"
    )
    rows = with_costly_columns(
        rows, found=when(replacements.isNotNull(), matches).otherwise(array())
    )
    segments = zip_with(
        split(text, _MENTION_CANDIDATE_PATTERN),
        "found",
        lambda gap, old: concat(
            gap, coalesce(try_element_at(replacements, old), old, lit(""))
        ),
    )
    replaced = F.filter(
        "found", lambda old: try_element_at(replacements, old).isNotNull()
    )
    return rows.select(
        "row",
        when(replacements.isNull(), text)
        .otherwise(array_join(segments, ""))
        .alias("text"),
        size(replaced).alias("n_replaced"),
    )


def _build_replacement_maps(docs: DataFrame, key: str) -> DataFrame:
    """Build a mention-to-replacement map for each document that contains personal data."""
    mention = col("mention")
    kind = col("kind")
    identity = col("identity")
    mentions = _extract_mentions(docs)
    surrogates = assign_surrogates(mentions.filter(~kind.isin(_PERMUTED_KINDS)), key)
    body = substr(mention, F.length("head") + 1)
    permuted = coalesce(
        try_element_at(_build_name_permutation(key), identity), lit("X")
    )
    generated = concat("head", _match_format(col("surrogate"), body, identity))
    replacement = when(kind.isin(_PERMUTED_KINDS), permuted).otherwise(generated)
    is_uppercase_name = kind.endswith("name") & (mention != identity)
    replacement = let(
        replacement,
        lambda value: when(is_uppercase_name, upper(value)).otherwise(value),
    )
    return (
        salted_join(mentions, surrogates, ["kind", "identity"], "left", "doc_no")
        .groupBy(*DOC_KEY)
        .agg(map_from_entries(collect_set(struct(mention, replacement))).alias("swaps"))
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all identifiers and name words in a single pass over the texts."""
    text = col("text")
    candidate_arrays = array(
        personal_data.extract_identifiers(text),
        person_names.extract_name_candidates(text),
    )
    exploded = docs.select(
        *doc_key_columns(),
        posexplode_outer(candidate_arrays).alias("is_run", "mentions"),
    )
    candidates = stage(
        exploded.select(*DOC_KEY, "is_run", explode("mentions").alias("mention"))
    )
    identifiers = personal_data.classify_identifiers(
        candidates.filter("is_run = 0").drop("is_run")
    )
    names = person_names.extract_name_words(candidates.filter("is_run = 1")).withColumn(
        "head", lit("")
    )
    return stage(
        identifiers.unionByName(
            names.filter(~col("mention").rlike(_FULL_IDENTIFIER_PATTERN))
        )
    )


def _hmac_sha256(key: str, text: str) -> str:
    return hmac.new(key.encode(), text.encode(), hashlib.sha256).hexdigest()


def _build_name_permutation(key: str) -> Column:
    """Map each listed name to the next of the same script and gender, ordered by keyed hash.

    Initials A-Z are mapped in the same way.
    """
    pairs = []
    for names in [*person_names.GIVEN_NAMES.values(), " ".join(ascii_uppercase)]:
        shuffled = sorted(names.split(), key=lambda name: _hmac_sha256(key, name))
        pairs += map(":".join, zip(shuffled, shuffled[1:] + shuffled[:1]))
    return str_to_map(lit(",".join(pairs)))


def _generate_candidates(
    entities: DataFrame, attempts: list[int], key: str
) -> DataFrame:
    kind = col("kind")
    identity = col("identity")
    attempt = col("attempt")
    seed = sha2(
        concat_ws("/", kind, attempt, identity, lit(_hmac_sha256(key, "seed"))), 256
    )
    extra_length = greatest(ceil((attempt - _STRICT_ATTEMPTS) / 4), lit(0)).cast("int")
    suffix = when(
        kind == "surname", regexp_extract(identity, _GENDERED_SUFFIX_PATTERN, 0)
    )
    suffix = suffix.when(
        kind == "email", regexp_extract(identity, r"\.[^.]+$", 0)
    ).otherwise("")
    stem = left(identity, F.length(identity) - F.length("ending"))
    is_hex = kind.isin("secret", "ipv6_address") & identity.rlike(r"^[\p{XDigit}:]+$")
    padded_stem = concat(repeat(left(stem, lit(1)), extra_length), stem)
    randomized = col("drawn")
    surrogate = (
        when(kind == "ip_address", _generate_ip_address(identity, extra_length > 0))
        .when(
            kind == "card",
            _append_luhn_digit(overlay(randomized, left(identity, lit(1)), 1, 2)),
        )
        .when(
            kind == "iban",
            _build_iban(left(identity, lit(2)), substr(randomized, extra_length + 5)),
        )
        .when(
            kind.isin("female_name", "male_name"),
            _add_gender_suffix(initcap(randomized), kind),
        )
        .when(kind.endswith("name") & (extra_length > 0), initcap(randomized))
        .otherwise(randomized)
    )
    return (
        entities.withColumn("attempt", explode(lit(attempts)))
        .transform(with_costly_columns, seed=seed, ending=suffix, is_hex=is_hex)
        .transform(with_costly_columns, drawn=_randomize_characters(padded_stem))
        .select(
            "kind",
            "identity",
            "attempt",
            concat(surrogate, "ending").alias("surrogate"),
        )
    )


def _seeded_random_int(position: Column, upper_bound: Column) -> Column:
    """Return an integer in ``[0, upper_bound)`` derived from the row's seed and ``position``."""
    return pmod(xxhash64("seed", position), upper_bound).cast("int")


def _randomize_characters(template: Column) -> Column:
    """Replace each letter and digit with a pseudorandom character of the same class."""

    def randomize_char(old: Column, position: Column) -> Column:
        alphabet = when(col("is_hex") & old.rlike("[a-fA-F]"), "abcdef")
        for char_class, letters in _ALPHABETS.items():
            alphabet = alphabet.when(old.rlike(f"(?iu){char_class}"), letters)
        alphabet = alphabet.otherwise(old)
        return _match_case(
            substring(
                alphabet, _seeded_random_int(position, F.length(alphabet)) + 1, 1
            ),
            old,
        )

    return array_join(transform(split(template, ""), randomize_char), "")


def _generate_ip_address(identity: Column, allow_any_width: Column) -> Column:
    """Generate an IPv4 address, preserving each octet's digit count unless ``allow_any_width``."""

    def randomize_octet(octet: Column, position: Column) -> Column:
        width = when(allow_any_width, 0).otherwise(F.length(octet))
        low = get(lit([0, 1, 10, 100]), width)
        high = get(lit([256, 10, 100, 255]), width)
        return (low + _seeded_random_int(position, high - low)).cast("string")

    return array_join(transform(split(identity, r"\."), randomize_octet), ".")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    total = aggregate(weighted_digits, lit(0), lambda acc, value: acc + value)
    return concat(digits, pmod(-total, 10).cast("string"))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and account number, with valid mod-97 check digits."""

    def update_remainder(acc: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (acc * when(value > 9, 100).otherwise(10) + value) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _add_gender_suffix(name: Column, kind: Column) -> Column:
    """Add the suffix that matches a generated name's script and gender."""
    is_female = kind == "female_name"
    suffixes = [
        when(
            name.rlike(rf"\p{{Is{script}}}$"),
            when(is_female, female_suffix).otherwise(male_suffix),
        )
        for script, (female_suffix, male_suffix) in _GIVEN_NAME_SUFFIXES.items()
    ]
    stem = regexp_replace(name, "(?<=..)[aeiouаеиоуяαεηιοω]$", "")
    return concat(stem, coalesce(*suffixes, lit("")))


def _match_format(surrogate: Column, body: Column, identity: Column) -> Column:
    """Apply a mention's separators and case to a surrogate if its length matches ``identity``."""

    def append_char(acc: Column, old: Column) -> Column:
        next_char = substring(surrogate, regexp_count(acc, lit("[0-9A-Z]")) + 1, 1)
        return concat(acc, when(old.rlike("[0-9A-Z]"), next_char).otherwise(old))

    characters = split(body, "")
    return (
        when(
            (body == identity) | (F.length(surrogate) != F.length(identity)), surrogate
        )
        .when(
            identity.rlike("^[0-9A-Z]+$"), aggregate(characters, lit(""), append_char)
        )
        .otherwise(
            array_join(zip_with(split(surrogate, ""), characters, _match_case), "")
        )
    )


def _match_case(new: Column, old: Column) -> Column:
    return when(old.rlike(r"\p{Lu}"), upper(new)).otherwise(new)
