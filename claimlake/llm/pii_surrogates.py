"""Replacement of personal data by keyed surrogates, in DataFrame functions only.

Letters and digits are replaced within their own kind: digits by digits, vowels by vowels, consonants by consonants, in the
same script and case. How far a character moves along its kind depends on the key and on the letters and digits before it,
not on spaces or punctuation. So a surrogate keeps the format of its entity, an entity has the same surrogate however it is
written, and different entities get different ones; a check over the whole corpus confirms the last before any text is
changed.

Names are found after a title or as a common given name with a surname. Each of their words has its own surrogate, and
common given names are exchanged for others of the same gender and script. Once a name is found, every mention of its words
in that text is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.syncmers import let
from claimlake.session import computed_once

_TITLES = "Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora|Г-н|Г-жа"
# Common given names by gender and script; surrogates are drawn from the same row.
GIVEN_NAMES = (
    "Adam Andrew Anthony Carlos Charles Daniel David Edward George Hans Henry Jacques James Javier John Joseph Karl Lucas "
    "Luis Mark Michael Miguel Paul Peter Philip Pierre Richard Robert Stefan Thomas William Wolfgang",
    "Alice Amelia Anna Barbara Carmen Catherine Charlotte Claire Elena Elizabeth Emily Emma Eva Hannah Helen Ingrid Isabel "
    "Jane Julia Laura Linda Lucy Maria Marie Mary Monika Olivia Patricia Sarah Sofia Susan Ursula",
    "Александр Алексей Андрей Борис Дмитрий Иван Михаил Николай Павел Сергей",
    "Анна Вера Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
)
_GIVEN = "|".join(GIVEN_NAMES).replace(" ", "|")
_SURNAME = r"\p{Lu}[\p{L}'-]*\p{L}"
_LABELS = "(?i:token|secret|password|passwd|api[_-]?key)"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# Kinds of entities. Each begins where no longer run of the same characters does, which keeps long words cheap.
# Titles and given names all begin with a capital: asking for one first spares the long lists at most characters.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "address": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<![\w(])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)"
    r"|(?<![\w(.-])\(?0\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?![\d-])",
    "national id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?!\w)",
    "bank account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "secret": rf"""(?<!\w){_LABELS} ?[=:] ?["']?[^\s"']{{8,}}""",
    "hash": r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)",
    "name": rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:(?:{_TITLES})\.? {_SURNAME}(?: {_SURNAME})?|(?:{_GIVEN}) {_SURNAME})",
}
# Only what begins with a digit or a plus may follow a small letter, so most characters of a text fail at once.
ANY = rf"(?:(?<![a-z])|(?=[\d+]))(?:{'|'.join(PATTERNS.values())})"
# What every entity has: most texts have none of it and are not searched further.
_HINT = rf"[0-9@]|(?=[tspkTSPK])(?i:token|secret|passw|key)|(?=\p{{Lu}})(?:(?:{_TITLES})\.?|{_GIVEN}) \p{{Lu}}"
# The part of an entity that says what it is, and stays.
_KEPT = rf"""^(?:{_LABELS} ?[=:] ?["']?|\+\d)"""
_IS_NAME = r"^(?:[\p{L}-]+\. )?\p{Lu}[\p{L}' -]*$"
_IS_TITLE = rf"^(?:{_TITLES})\.?$"

_DIGITS = "0123456789"
_HEX_LETTERS = "abcdef"
_VOWELS = ("aeiou", "áéíóúàèìòùâêîôûäëïöü", "аеиоуыэюя")
_KINDS = (_DIGITS, *_VOWELS, "bcdfghjklmnpqrstvwxyz", "çñß", "бвгджзклмнпрстфхцчшщ")
# Format only: these never tell entities apart.
_PUNCTUATION = " .-()"


def _moved(kind: str, c: Column, steps: Column) -> Column:
    place = F.position(c, F.lit(kind)) - 1
    return F.substring(F.lit(kind), F.pmod(place + steps, F.lit(len(kind))).cast("int") + 1, F.lit(1))


def _steps(before: Column, key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(key), F.lower(before)), F.lit(1 << 40))


def _replaced(text: Column, key: str, is_name: bool) -> Column:
    """The text with its letters and digits moved, but for what says which kind of entity it is."""
    kept = F.lit(0) if is_name else F.char_length(F.regexp_extract(text, _KEPT, 0))
    is_hex = F.lit(False) if is_name else F.regexp_replace(text, _KEPT, "").rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$")

    def replaced(chars: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            low = F.lower(c)
            far = _steps(F.translate(F.substring(text, F.lit(1), i), _PUNCTUATION, ""), key)
            moved = F.when(is_hex & F.lit(_HEX_LETTERS).contains(low), _moved(_HEX_LETTERS, low, far))
            for kind in _KINDS:
                moved = moved.when(F.lit(kind).contains(low), _moved(kind, low, far))
            stays = i < kept
            if is_name:  # the last vowel often tells the gender
                stays = F.lit("".join(_VOWELS)).contains(low) & ~F.coalesce(F.get(chars, i + 1), F.lit(" ")).rlike(r"\p{L}")
            return F.when(stays, c).otherwise(F.coalesce(F.when(c == low, moved).otherwise(F.upper(moved)), c))

        return F.array_join(F.transform(chars, one), "")

    return let(F.filter(F.split(text, ""), lambda c: c != ""), replaced)


def _name_word(word: Column, key: str) -> Column:
    """The surrogate of one word of a name. Titles stay, and common given names are exchanged within their row."""
    found = F.when(word.rlike(_IS_TITLE), word)
    for number, row in enumerate(GIVEN_NAMES):
        names = row.split()
        listed = F.array(*[F.lit(name) for name in names])
        place = F.array_position(listed, word)
        # All names of a row move equally far, so different ones stay different; none stays where it is.
        far = F.pmod(F.xxhash64(F.lit(key), F.lit(number)), F.lit(len(names) - 1)) + 1
        found = found.when(place > 0, F.get(listed, F.pmod(place - 1 + far, F.lit(len(names))).cast("int")))
    return found.otherwise(_replaced(word, key, is_name=True))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity."""

    def octets(parts: Column) -> Column:
        def one(octet: Column, i: Column) -> Column:
            value = octet.cast("long") + _steps(F.array_join(F.slice(parts, 1, i), "."), key)
            return F.pmod(value, F.lit(256)).cast("string")

        return F.array_join(F.transform(parts, one), ".")

    name = F.array_join(F.transform(F.split(entity, " "), lambda word: _name_word(word, key)), " ")
    return (
        F.when(entity.rlike(f"^{PATTERNS['address']}$"), let(F.split(entity, r"\."), octets))
        .when(entity.rlike(_IS_NAME), name)
        .otherwise(_replaced(entity, key, is_name=False))
    )


def entity_pattern(text: Column) -> Column:
    """A pattern for all entities of a text, mentions of the names found in it included; null if it has none."""
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PATTERNS["name"]), F.lit(0)), lambda name: F.split(name, " ")))
    words = F.array_distinct(F.filter(names, lambda w: ~w.rlike(_IS_TITLE) & (F.char_length(w) > 1)))
    # Longer words first, so that a name is not taken for another that it begins with.
    ordered = F.reverse(F.array_sort(words))
    mentions = F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(ordered, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(text.rlike(_HINT), F.when(F.size(words) > 0, mentions).otherwise(ANY))


def entities(text: Column, pattern: Column) -> Column:
    """All entities of a text in order; an empty array if there is no pattern."""
    return F.coalesce(F.regexp_extract_all(text, pattern, F.lit(0)), F.array().cast("array<string>"))


def _distinct_under(found: DataFrame, key: str) -> bool:
    """Whether no two entities of the corpus share a surrogate; capitals don't make another entity."""
    pairs = found.select(F.lower("entity").alias("entity")).distinct()
    shared = computed_once(pairs, surrogate=surrogate(F.col("entity"), key)).groupBy("surrogate").count()
    return shared.filter("count > 1").isEmpty()


def replace_entities(docs: DataFrame, key: str = "surrogates", text_col: str = "text") -> DataFrame:
    """Replace the personal data in each text, and add n_entities, the number of replacements.

    Whoever has ``key`` can link surrogates to guessed originals, so production keys are secret. If two entities of
    the corpus shared a surrogate, the key is changed by a counter until none do. Texts without entities, and null and
    empty ones, stay as they are. A column named n_entities is replaced; all others are kept.
    """
    columns = [c for c in docs.columns if c != "n_entities"]
    docs = docs.select(*[docs[c] for c in columns])
    # Own columns stay apart from those of the table, whatever their names are.
    others = [F.col(f"`{c}`") for c in columns if c != text_col]
    rows = docs.select(F.struct(*others, F.lit(0).alias("")).alias("row"), F.col(f"`{text_col}`").alias("text"))
    rows = computed_once(rows, pattern=entity_pattern(F.col("text")))
    rows = computed_once(rows, found=entities(F.col("text"), F.col("pattern")))
    found = rows.select(F.explode("found").alias("entity"))
    version = 0
    while not _distinct_under(found, f"{key}:{version}"):
        version += 1

    pieces = F.zip_with(
        F.split("text", F.col("pattern"), -1),
        "found",
        lambda gap, entity: F.concat(gap, F.when(entity.isNull(), "").otherwise(surrogate(entity, f"{key}:{version}"))),
    )
    text = F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return rows.select(
        *[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in columns],
        F.size("found").cast("long").alias("n_entities"),
    )
