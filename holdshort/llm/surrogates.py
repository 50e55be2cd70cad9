"""Replace personal data by invented data of the same kind, with built-in functions only.

Each entity of the corpus draws a surrogate from a keyed hash of its value. A draw is refused if it
equals any real entity of the corpus or another entity's surrogate, and is then repeated. So all
mentions of one entity stay alike, in every document, and different entities stay different.
"""

import hashlib
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.llm import entities
from holdshort.llm.documents import DOC_KEY, annotate_documents, key_columns
from holdshort.llm.entities import (
    COUNTRY_CODE_PATTERN,
    NAME_KIND,
    regex_alternation,
    map_value,
)
from holdshort.llm.names import LETTER_RANGES, SCRIPTS, SURNAME, SURNAME_ENDINGS, Script
from holdshort.llm.staging import salted_join, stage, staged

MAX_ROUNDS = 40
# A format that is still too crowded after so many rounds grows by a character per further round.
_FORMAT_PRESERVING_ROUNDS = 6
# Each round offers an entity more draws than the last, up to this many.
_MAX_DRAWS = 16
_ENTITY_KEY = ["kind", "value"]


def replace_entities(docs: DataFrame, secret: bytes) -> DataFrame:
    """The same rows with surrogates in their `text`, and the number `n_replaced` of mentions.

    Names keep their script, gender and case. Addresses, numbers and credentials keep their length,
    punctuation and kinds of characters; phone numbers also their country, card numbers their first
    digit, with a valid check digit. Only a format with no free value left is widened. The result
    depends on `secret`, which shows in query plans, and on the set of entities, not on row order.

    Texts without a mention, null and empty ones included, are unchanged and never shuffled. Long
    texts are read whole. Repeated rows and null ids are all returned, other columns are passed on,
    and no rows give no rows.
    """
    text = F.col("text").cast("string")
    clean = docs.filter(~entities.has_mention(text)).withColumn("n_replaced", F.lit(0))
    numbered = [f"column_{number}" for number in range(len(docs.columns))]
    flagged = docs.filter(entities.has_mention(text)).toDF(*numbered)
    flagged = stage(flagged, "texts-with-entities").toDF(*docs.columns)
    texts = flagged.select(*key_columns(), text).toDF(*DOC_KEY, "text").distinct()
    return clean.unionByName(annotate_documents(flagged, _rewritten(texts, secret)))


@staged
def assign_surrogates(found: DataFrame, secret: bytes) -> DataFrame:
    """Add a `surrogate` to a staged table with one row per `kind` and `value`, and their `role`."""
    taken = found.selectExpr("kind", "value AS surrogate")
    seed = hmac_sha256(secret, F.concat_ws(" ", *_ENTITY_KEY, "round", "draw"))
    invented = _generate_surrogate(DeterministicSampler(F.col("seed")), F.col("round"))
    pending, settled = found, []
    for round_number in range(MAX_ROUNDS):
        draws = F.explode(F.sequence(F.lit(1), F.lit(min(4**round_number, _MAX_DRAWS))))
        offers = (
            pending.withColumns({"round": F.lit(round_number), "draw": draws})
            .withColumn("seed", seed)
            .withColumn("surrogate", invented)
        )
        # An offer goes to one of the entities that drew it, and each entity takes its first offer.
        claim = F.struct("seed", "draw", "value")
        won = (
            stage(offers.select("kind", "surrogate", claim.alias("claim")), "offers")
            .groupBy("kind", "surrogate")
            .agg(F.min("claim").alias("claim"))
            .join(taken, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "claim.value")
            .agg(F.min_by("surrogate", "claim.draw").alias("surrogate"))
        )
        settled.append(stage(won, "surrogates"))
        taken = taken.union(settled[-1].select("kind", "surrogate"))
        pending = stage(
            pending.join(settled[-1], _ENTITY_KEY, "left_anti"), "pending-entities"
        )
        if pending.isEmpty():
            return found.join(reduce(DataFrame.union, settled), _ENTITY_KEY)
    raise RuntimeError(f"Some entities found no free surrogate in {MAX_ROUNDS} rounds")


def hmac_sha256(secret: bytes, message: Column) -> Column:
    """The HMAC of RFC 2104, in hexadecimal."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


@dataclass(frozen=True)
class DeterministicSampler:
    """Repeatable random choices: one independent throw for each `turn`."""

    seed: Column

    def below(self, limit: Column | int, turn: Column | int) -> Column:
        return F.pmod(F.xxhash64(self.seed, F.lit(turn)), F.lit(limit)).cast("int")

    def letter(self, alphabet: Column | str, turn: Column | int) -> Column:
        alphabet = F.lit(alphabet)
        return F.substring(alphabet, self.below(F.length(alphabet), turn) + 1, 1)

    def word(self, words: list[str], turn: int) -> Column:
        return F.split(F.lit(" ".join(words)), " ")[self.below(len(words), turn)]

    def scrambled(self, text: Column, letters: Column) -> Column:
        """Other digits for digits, and for letters other `letters`, or if null ones like them."""

        def like(char: Column, place: Column) -> Column:
            by_script = (
                F.when(
                    char.rlike(rf"\p{{Is{name}}}"),
                    "".join(map(chr, range(ord(a), ord(z) + 1))),
                )
                for name, (a, z) in LETTER_RANGES.items()
            )
            alphabet = F.coalesce(letters, *by_script, F.lit(string.ascii_lowercase))
            return (
                F.when(char.rlike(r"\p{N}"), self.letter(string.digits, place))
                .when(
                    char.rlike(r"\p{L}"),
                    _match_case(char, self.letter(alphabet, place)),
                )
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(text, ""), like), "")


@staged
def _rewritten(texts: DataFrame, secret: bytes) -> DataFrame:
    pattern = entities.build_mention_pattern(F.col("names"))
    parsed = texts.withColumn(
        "names", entities.extract_name_words(F.col("text"))
    ).select(
        *DOC_KEY,
        "names",
        F.regexp_extract_all("text", pattern, 0).alias("mentions"),
        F.split("text", pattern).alias("gaps"),
    )
    parsed = stage(parsed, "parsed-texts")
    mention, kind = F.col("mention"), F.col("kind")
    mentions = (
        parsed.select(*DOC_KEY, F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", entities.classify_mention(mention))
        .withColumn("value", entities.normalize_mention(mention, kind))
    )
    mentions = stage(mentions, "mentions")
    roles = parsed.select(F.inline("names")).select(
        F.lit(NAME_KIND), F.lower("word"), "role", F.lit(0)
    )
    found = (
        mentions.selectExpr(*_ENTITY_KEY, f"'{SURNAME}' AS role", "1 AS n_mentions")
        .union(roles)
        .groupBy(*_ENTITY_KEY)
        .agg(F.min("role").alias("role"), F.sum("n_mentions").alias("n_mentions"))
    )
    surrogates = assign_surrogates(stage(found, "entities"), secret)

    written = F.struct(
        "place", _match_format(mention, kind, F.col("surrogate")).alias("text")
    )
    replacements = (
        salted_join(
            mentions, surrogates, _ENTITY_KEY, "n_mentions", [*DOC_KEY, "place"]
        )
        .groupBy(*DOC_KEY)
        .agg(F.sort_array(F.collect_list(written))["text"].alias("replacements"))
    )
    fillings = F.coalesce("replacements", "mentions")
    text = _interleave(F.col("gaps"), fillings)
    return parsed.join(replacements, DOC_KEY, "left").select(
        *DOC_KEY, text.alias("text"), F.size(fillings).alias("n_replaced")
    )


def _generate_surrogate(dice: DeterministicSampler, round_number: Column) -> Column:
    """A value of the same `kind`, `role` and format as `value`."""
    value = F.col("value")
    growth = F.greatest(round_number - _FORMAT_PRESERVING_ROUNDS, F.lit(0))
    is_hex = (F.col("kind") == "secret") & value.rlike("^[0-9a-f]+$")
    wider = F.concat(F.repeat(F.substring(value, 1, 1), growth), value)
    scrambled = dice.scrambled(wider, F.when(is_hex, "abcdef"))

    def after(kept: int) -> Column:
        return F.substr(scrambled, F.lit(kept + 1))

    top_domain = r"\.[^.]*$"
    first_dialled = F.when(value.startswith("0"), "0").otherwise(
        dice.letter("23456789", -1)
    )
    by_script = (
        F.when(
            value.rlike(rf"^\p{{Is{name}}}"), _generate_name(dice, script, round_number)
        )
        for name, script in SCRIPTS.items()
    )
    by_kind = {
        "email": F.regexp_replace(
            scrambled, top_domain, F.regexp_extract(value, top_domain, 0)
        ),
        "ip": _generate_ip_address(dice, keep_widths=growth == 0),
        "card": _append_luhn_digit(F.concat(F.substring(value, 1, 1), after(2))),
        "ssn": F.concat(dice.letter("1234578", -1), after(1)),
        "phone": F.concat(first_dialled, after(1)),
        "access_key": F.concat(
            F.substring(value, 1, 4), F.translate(after(4), "0189", "2367")
        ),
        NAME_KIND: F.coalesce(*by_script),
    }
    return F.coalesce(map_value(F.col("kind"), by_kind), scrambled)


def _generate_name(
    dice: DeterministicSampler, script: Script, round_number: Column
) -> Column:
    """A real given name at first. Surnames and later draws are made of more and more syllables."""
    role = F.col("role")

    def syllable(turn: Column) -> Column:
        return F.concat(
            dice.letter(script.consonants, turn), dice.letter(script.vowels, turn + 1)
        )

    stem = F.array_join(
        F.transform(F.sequence(F.lit(0), round_number + 3, F.lit(3)), syllable), ""
    )
    gendered = F.regexp_substr("value", F.lit(f"{regex_alternation(SURNAME_ENDINGS)}$"))
    own_ending = F.when(
        role == SURNAME, F.concat(dice.letter(script.consonants, -1), gendered)
    )
    usual_ending = map_value(
        role, {name: F.lit(ending) for name, ending in script.endings.items()}
    )
    invented = F.concat(stem, F.coalesce(own_ending, usual_ending))
    real = {gender: dice.word(names, -2) for gender, names in script.given.items()}
    return F.coalesce(F.when(round_number < 2, map_value(role, real)), invented)


def _generate_ip_address(dice: DeterministicSampler, keep_widths: Column) -> Column:
    def octet(old: Column, place: Column) -> Column:
        width = F.when(keep_widths, F.length(old)).otherwise(0)
        low = F.greatest(F.lit([0, 0, 10, 100])[width], (place == 0).cast("int"))
        stop = F.least(F.lit([256, 10, 100, 256])[width], F.when(place == 0, 224))
        return (low + dice.below(stop - low, place)).cast("string")

    return F.array_join(F.transform(F.split("value", r"\."), octet), ".")


def _append_luhn_digit(digits: Column) -> Column:
    """Append the digit that makes a number pass the Luhn test."""

    def term(digit: Column, place: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(place % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), term)
    check = F.pmod(
        F.aggregate(terms, F.lit(0), lambda rest, term: rest - term), F.lit(10)
    )
    return F.concat(digits, check.cast("string"))


def _match_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Write an entity's surrogate the way that one mention writes its value."""
    chars = F.split(surrogate, "")
    punctuation = F.split(F.regexp_replace(mention, COUNTRY_CODE_PATTERN, ""), r"\d")
    number = F.concat(
        F.regexp_extract(mention, COUNTRY_CODE_PATTERN, 0),
        _interleave(punctuation, chars),
    )
    name = F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        F.initcap(surrogate)
    )
    email = F.array_join(F.zip_with(F.split(mention, ""), chars, _match_case), "")
    return (
        F.when(kind.isin("card", "ssn", "phone"), number)
        .when(kind == NAME_KIND, name)
        .when(kind == "email", email)
        .otherwise(surrogate)
    )


def _match_case(model: Column, char: Column) -> Column:
    return F.when(model.rlike(r"\p{Lu}"), F.upper(char)).otherwise(char)


def _interleave(gaps: Column, fillings: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, fillings, lambda a, b: F.concat_ws("", a, b)), ""
    )
