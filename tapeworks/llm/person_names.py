"""Person name detection using only built-in Spark functions.

A name is a sequence of capitalized words, initials and particles that follows a title or starts
with a given name. Given names come from a built-in list or are inferred from the corpus: if any
document contains "Mrs. Ngozi Okafor", "Ngozi" is treated as a female given name in all documents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    initcap,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    upper,
    when,
    xxhash64,
)

from tapeworks.llm.corpus import DOC_KEY
from tapeworks.llm.personal_data import with_word_boundaries
from tapeworks.scaling.lookup import Lookup

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Amelia Amy Angela Ann Anna Ashley Barbara Betty Brenda
        Camille Carmen Carol Catherine Charlotte Christine Claire Cynthia Deborah Donna Dorothy
        Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Janet Jennifer Jessica Julia
        Karen Kathleen Kimberly Laura Linda Lisa Lucía Margaret Maria María Marie Mary Melissa
        Michelle Monika Nancy Nicole Olivia Pamela Patricia Priya Rachel Rebecca Samantha Sandra
        Sarah Sharon Sofia Stephanie Susan""",
    (
        "latin",
        "male",
    ): """Ahmed Alexander Andrew Anthony Antonio Benjamin Bob Brian Carlos Charles
        Christopher Daniel David Dennis Donald Edward Eric François Gary George Gregory Hans Henry
        Jacob Jacques James Jason Javier Jeffrey John Jonathan José Joseph Joshua Juan Jürgen Justin
        Kenneth Kevin Klaus Larry Luis Matthew Michael Miguel Mohammed Nicholas Patrick Paul Peter
        Pierre Richard Robert Ronald Ryan Samuel Stefan Stephen Steven Thomas Timothy William
        Wolfgang""",
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης Χρήστος",
}
# Titles by the gender they imply.
_TITLES = {
    "female": "Mrs|Ms|Miss|Frau|Mme|Mlle|Sra",
    "male": "Mr|Sir|Herr|Sr",
    "none": "Dr|Prof",
}
# Surname particles. These are not identifying, so they are left unchanged.
_PARTICLES = "al|bin|da|de|de la|del|di|du|van|van der|von"

_CAPITALIZED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:['’-]?\p{Lu}\p{Ll}++)*+"
_ALL_CAPS = r"\p{Lu}{2,}+(?:-\p{Lu}{2,}+)*+"
_INITIALS = r"(?:\p{Lu}\. ?)*+"
NAME_WORD_PATTERN = rf"{_CAPITALIZED}|{_ALL_CAPS}|\p{{Lu}}(?=\.)"

_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names.split()]
_TITLE = rf"(?:{'|'.join(_TITLES.values())})\.? "
_NEXT_WORD = rf" (?!{_TITLE}){_INITIALS}(?:(?:{_PARTICLES}) )?{_CAPITALIZED}"
_ALL_CAPS_GIVEN_NAME = rf"(?:(?:{'|'.join(_ALL_GIVEN_NAMES).upper()}) )"
# In all-caps text, case cannot mark the end of a name, so only one surname is matched.
_NAME_CANDIDATE_PATTERN = r"(?=\p{Lu})" + with_word_boundaries(
    rf"{_TITLE}{_INITIALS}(?:(?:{_PARTICLES}) )?{_CAPITALIZED}(?:{_NEXT_WORD})*+"
    rf"|{_CAPITALIZED}(?:{_NEXT_WORD})++"
    rf"|(?:(?i:{_TITLE})|(?=\p{{Lu}}{{2}}){_ALL_CAPS_GIVEN_NAME}){_ALL_CAPS_GIVEN_NAME}?{_INITIALS}{_ALL_CAPS}"
)


def extract_name_candidates(text: Column) -> Column:
    """Extract the distinct word sequences in a text that may be, or end with, a person's name."""
    return array_distinct(regexp_extract_all(text, lit(_NAME_CANDIDATE_PATTERN), 0))


def extract_name_words(candidates: DataFrame) -> DataFrame:
    """Return each word of the person names in ``candidates``, with its ``kind`` and ``identity``.

    Input candidates and output words both use the ``mention`` column. The kind is ``listed_name``,
    ``initial``, ``surname`` or, for inferred names, ``female_name``, ``male_name`` or
    ``given_name``. The same word repeated does not count as a full name.
    """
    candidate = col("run")
    word = col("mention")
    identity = col("identity")
    without_title = regexp_replace(candidate, f"^(?i:{_TITLE})", "")
    parts = array_distinct(regexp_extract_all(without_title, lit(NAME_WORD_PATTERN), 0))
    words = (
        candidates.withColumnRenamed("mention", "run")
        .select(
            *DOC_KEY,
            candidate,
            (without_title != candidate).alias("has_title"),
            parts.alias("parts"),
        )
        .select(
            *DOC_KEY,
            "has_title",
            xxhash64(candidate).alias("run_key"),
            (_has_title("female") - _has_title("male")).alias("femininity"),
            size("parts").alias("n_words"),
            posexplode("parts").alias("place", "mention"),
        )
        .withColumn(
            "identity", when(word == upper(word), initcap(word)).otherwise(word)
        )
    )
    kind = (
        when(length(identity) == 1, "initial")
        .when(identity.isin(_ALL_GIVEN_NAMES), "listed_name")
        .otherwise(coalesce("learned", lit("surname")))
    )
    starts_name = col("kind").endswith("_name") & (col("place") < col("n_words") - 1)
    running_window = Window.partitionBy(*DOC_KEY, "run_key").orderBy("place")
    return (
        _infer_given_names(words)
        .join(words, "left", spread_by="doc_no")
        .withColumn("kind", kind)
        .withColumn(
            "is_name", col("has_title") | bool_or(starts_name).over(running_window)
        )
        .filter("is_name")
        .select(*DOC_KEY, "mention", "kind", identity)
    )


def _has_title(gender: str) -> Column:
    return col("run").rlike(rf"^(?i:{_TITLES[gender]})\.? ").cast("int")


def _infer_given_names(words: DataFrame) -> Lookup:
    """Infer given names from words between a title and another name, and gender by title majority."""
    gender_score = F.sum("femininity")
    kind = (
        when(gender_score > 0, "female_name")
        .when(gender_score < 0, "male_name")
        .otherwise("given_name")
    )
    given_names = words.filter("has_title AND place = 0 AND n_words > 1")
    return Lookup(
        given_names.groupBy("identity").agg(kind.alias("learned")), ["identity"]
    )
