"""Format-preserving pseudonyms for personal data in texts.

Payment card and bank account numbers, phone numbers, IP addresses, social security numbers and dates are
checked for validity and replaced by another valid value of the same format. The replacement is a keyed
permutation (a Feistel network over the format's values), so equal values get equal pseudonyms in
every document, different values never meet, and the holder of the key can undo it. E-mail addresses,
secrets and IPv6 addresses have no fixed set of values and get a keyed digest in their own format.

The key comes from the setting ``spark.churnscope.pseudonym.secret``. Where it is unset, the session draws a random
one: pseudonyms then link the documents of this session only, and nobody can undo them later.

Everything runs as SQL expressions. Texts without a digit or an at sign are passed through unread.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.shared import c, read_corpus

ROUNDS = 8
KEY_SETTING = "spark.churnscope.pseudonym.secret"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
#: How access tokens of common services begin.
TOKEN = "(?:gh[opsur]_|github_pat_|glpat-|sk-|xox[abprs]-)"
#: Patterns of each kind of value. Possessive repeats keep the search linear in long texts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": rf"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{{16}}(?![0-9A-Za-z])|{TOKEN}[0-9A-Za-z_-]{{16,}}+"
    r"|(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?[0-9A-Za-z_/+-]{12,}+)",
    "ip": rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "ipv6": r"(?<![0-9A-Za-z:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){2,6}(?::[0-9A-Fa-f]{1,4}){1,5})(?![0-9A-Za-z:])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ -]?)?\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9A-Za-z])"
    r"|\+[0-9]{1,3}[ -][0-9]{3}[ -][0-9]{3}[ -][0-9]{4}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z.+-])(?:1[ .-])?(?:[0-9]{3}-[0-9]{3}-|[0-9]{3}\.[0-9]{3}\.|[0-9]{3} [0-9]{3} )[0-9]{4}(?![0-9A-Za-z]|[.-][0-9])"
    r"|(?<![0-9A-Za-z.+-])0[1-9][0-9]{1,3}[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9A-Za-z]|[.-][0-9])"
    r"|(?<![0-9A-Za-z])\+[1-9](?:[0-9]{0,2}[ .-](?:[0-9](?:[ .-][0-9]{2}){4}|\(?[0-9]{1,5}\)?[ .-](?:[0-9]{3,4}[ .-][0-9]{3,4}|[0-9]{4,7}))|[0-9]{7,14})(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}(?:-[0-9]{2}-| [0-9]{2} )[0-9]{4}(?![0-9A-Za-z-])",
    "date": r"(?<![0-9A-Za-z-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?!(?!T[0-9]{2}:)[0-9A-Za-z-])"
    r"|(?<![0-9A-Za-z/.-])(?:[0-9]{2}/[0-9]{2}/|[0-9]{2}\.[0-9]{2}\.)(?:19|20)[0-9]{2}(?![0-9A-Za-z/-]|\.[0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}(?: [0-9]{4}){3}"
    r"|[0-9]{4}-[0-9]{6}-[0-9]{5}|[0-9]{4} [0-9]{6} [0-9]{5})(?![0-9A-Za-z])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Country code at the start of an international number.
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
FIRST_DAY, DAYS = "1900-01-01", (319, 229)  # 319 * 229 days reach to 2099-12-31


def _digest(key: str, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]).cast("binary"), 256)


def permuted(value: Column, high: Column | int, low: Column | int, key: str, kind: str, undo: bool = False) -> Column:
    """Keyed permutation of the numbers from 0 to ``high * low - 1``.

    The number is split into ``(value div low, value mod low)``; each round shifts one part, modulo
    its size, by a digest of the other.
    """
    high, low = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (high, low))

    def step(state: Column, number: Column) -> Column:
        odd = number % 2 == 1
        shift = F.conv(F.substring(_digest(key, kind, number, F.when(odd, state.low).otherwise(state.high)), 1, 15), 16, 10).cast("long")
        shift = -shift if undo else shift
        return F.struct(
            F.when(odd, F.pmod(state.high + F.pmod(shift, high), high)).otherwise(state.high).alias("high"),
            F.when(odd, state.low).otherwise(F.pmod(state.low + F.pmod(shift, low), low)).alias("low"),
        )

    start = F.struct(F.floor(value / low).cast("long").alias("high"), F.pmod(value, low).alias("low"))
    rounds = F.sequence(F.lit(ROUNDS), F.lit(1)) if undo else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(rounds, start, step, lambda s: s.high * low + s.low)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refilled(mask: Column, digits: Column, kind: str = "0-9") -> Column:
    """``mask`` with its digits (characters of ``kind``) replaced, in order, by ``digits``."""
    before = lambda i: F.length(F.regexp_replace(F.substr(mask, F.lit(1), i), f"[^{kind}]", ""))
    filled = F.transform(F.split(mask, ""), lambda ch, i: F.when(ch.rlike(f"[{kind}]"), F.substr(digits, before(i) + 1, F.lit(1))).otherwise(ch))
    return F.array_join(filled, "")


def _permuted_digits(digits: Column, key: str, kind: str, undo: bool) -> Column:
    """Permutation of all digit strings of the same length, up to 18 digits."""
    n = F.length(digits)
    tens = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    low = F.floor(n / 2).cast("int")
    return F.lpad(permuted(digits.cast("long"), tens(n - low), tens(low), key, kind, undo).cast("string"), n, "0")


def _check_digit(payload: Column) -> Column:
    """The digit that makes a card number valid when it follows ``payload``."""
    doubled = F.transform(
        F.split(F.reverse(payload), ""),
        lambda d, i: F.when(i % 2 == 1, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.pmod(-F.aggregate(doubled, F.lit(0), lambda a, d: a + d), F.lit(10)).cast("string")


def _card(value: Column, key: str, undo: bool) -> Column:
    digits = _digits(value)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    valid = F.right(digits, F.lit(1)) == _check_digit(payload)
    new = _permuted_digits(payload, key, "card", undo)
    return F.when(valid, _refilled(value, F.concat(new, _check_digit(new)))).otherwise(value)


def _phone(value: Column, key: str, undo: bool) -> Column:
    """The country code or leading zero stays, so a number gets the same pseudonym in every layout that names its country.

    North American areas do not begin with 0 or 1, and groups of digits between spaces that do are no phone number.
    Nor do exchanges in use, so those that do are only exchanged among themselves.
    """
    digits = _digits(value)
    country = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0)).when(value.startswith("0"), "0")
    country = F.coalesce(country, F.substr(digits, F.lit(1), F.length(digits) - 10))
    number = F.substr(digits, F.length(country) + 1)
    american = country.isin("", "1") & number.rlike("^[2-9][0-9]{9}$")
    part = lambda at, n: F.substring(number, at, n).cast("long")
    in_use = part(4, 3) >= 200
    first, exchanges = F.when(in_use, 200).otherwise(0), F.when(in_use, 800).otherwise(200)
    place = ((part(1, 3) - 200) * exchanges + part(4, 3) - first) * 10000 + part(7, 4)
    new = permuted(place, 800 * exchanges, 10000, key, "american phone", undo)
    area, exchange = F.floor(new / (exchanges * 10000)) + 200, F.floor(new / 10000) % exchanges + first
    other = _permuted_digits(number, key, "phone", undo)
    renumbered = F.when(american, F.format_string("%03d%03d%04d", area, exchange, new % 10000)).otherwise(other)
    other_layout = ~value.rlike("^(?:1 )?[1-9][0-9]{2} ")
    return F.when(american | other_layout, _refilled(value, F.concat(country, renumbered))).otherwise(value)


def _iban(value: Column, key: str, undo: bool) -> Column:
    """Country, letters and all but the last 18 digits stay; the check digits are worked out anew."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.substring(plain, 1, 2), F.substr(plain, F.lit(5))

    def remainder(check: Column) -> Column:
        number = lambda ch: F.when(ch.rlike("[A-Z]"), F.ascii(ch) - 55).otherwise(F.try_to_number(ch, F.lit("9")).cast("int"))
        step = lambda rest, ch: (rest * F.when(ch.rlike("[A-Z]"), 100).otherwise(10) + number(ch)) % 97
        return F.aggregate(F.split(F.concat(account, country, check), ""), F.lit(0), step)

    digits = _digits(account)
    changing = F.right(digits, F.least(F.length(digits), F.lit(18)))
    new = _refilled(account, F.concat(F.substr(digits, F.lit(1), F.length(digits) - F.length(changing)), _permuted_digits(changing, key, "iban", undo)))
    valid = remainder(F.substring(plain, 3, 2)) == 1
    account = new
    check = F.lpad((98 - remainder(F.lit("00"))).cast("string"), 2, "0")
    return F.when(valid & (F.length(changing) > 1), _refilled(value, F.concat(country, check, new), "0-9A-Z")).otherwise(value)


def _ssn(value: Column, key: str, undo: bool) -> Column:
    """Area 001-899 but 666, group 01-99, serial 0001-9999; other numbers are not social security numbers."""
    part = lambda at, n: F.substring(value, at, n).cast("long")
    area = part(1, 3)
    valid = (area > 0) & (area < 900) & (area != 666) & (part(5, 2) > 0) & (part(8, 4) > 0)
    number = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + part(5, 2) - 1) * 9999 + part(8, 4) - 1
    new = permuted(number, 898, 99 * 9999, key, "ssn", undo)
    new_area = F.floor(new / (99 * 9999)) + 1
    new_area = new_area + F.when(new_area >= 666, 1).otherwise(0)
    text = F.format_string("%03d%02d%04d", new_area, F.floor(new / 9999) % 99 + 1, new % 9999 + 1)
    return F.when(valid, _refilled(value, text)).otherwise(value)


def _ip(value: Column, key: str, undo: bool) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, o: a * 256 + o.cast("long"))
    new = permuted(number, 65536, 65536, key, "ip", undo)
    return F.concat_ws(".", *[F.pmod(F.floor(new / 256**k), F.lit(256)).cast("string") for k in (3, 2, 1, 0)])


def _date(value: Column, key: str, undo: bool) -> Column:
    """Year, month, day with hyphens; day, month, year with dots; with slashes the month comes first if it can.

    A date with slashes whose day comes first cannot be undone if the pseudonym could be read both ways.
    """
    day_first = value.contains("/") & F.try_to_date(value, "MM/dd/yyyy").isNull()
    layouts = ((day_first, "dd/MM/yyyy"), (value.contains("/"), "MM/dd/yyyy"), (value.contains("."), "dd.MM.yyyy"), (F.lit(True), "yyyy-MM-dd"))
    by_layout = lambda of: F.coalesce(*[F.when(holds, of(layout)) for holds, layout in layouts])
    day = F.datediff(by_layout(lambda layout: F.try_to_date(value, layout)), F.lit(FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(day.cast("long"), *DAYS, key, "date", undo).cast("int"))
    return F.when(day.isNull(), value).otherwise(by_layout(lambda layout: F.date_format(new, layout)))


def _ipv6(value: Column, key: str) -> Column:
    return _refilled(value, _digest(key, "ipv6", F.lower(value)), "0-9A-Fa-f")


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("u"), F.substring(_digest(key, "email", F.lower(value)), 1, 16), F.lit("@mail.invalid"))


def _secret(value: Column, key: str) -> Column:
    """The name before a secret stays; the secret becomes digits and letters of the same length."""
    access_key = value.startswith("AKIA")
    name = F.when(access_key, "AKIA").otherwise(F.regexp_extract(value, rf"^({TOKEN}|[A-Za-z_]+ ?[=:] ?[\"']?)", 1))
    secret = F.substr(value, F.length(name) + 1)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(secret) / 64).cast("int")), lambda k: _digest(key, "secret", secret, k))
    new = F.substr(F.array_join(blocks, ""), F.lit(1), F.length(secret))
    return F.concat(name, F.when(access_key, F.upper(new)).otherwise(new))


def session_key(spark: SparkSession) -> str:
    """The key of the session's settings, drawn at random and set there if there is none."""
    if not spark.conf.get(KEY_SETTING, None):
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """Pseudonym of one found value; a value that is not valid in its format stays as it is.

    With ``undo``, numbers and dates are turned back; e-mail addresses, secrets and IPv6 addresses cannot be.
    """
    whole = lambda kind: value.rlike(rf"^(?:{PATTERNS[kind]})$")
    kinds = [(kind, make(value, key, undo)) for kind, make in (("ip", _ip), ("iban", _iban), ("phone", _phone), ("ssn", _ssn), ("date", _date), ("card", _card))]
    if not undo:
        kinds = [("email", _email(value, key)), ("secret", _secret(value, key)), ("ipv6", _ipv6(value, key)), *kinds]
    return reduce(lambda rest, kind: F.when(whole(kind[0]), kind[1]).otherwise(rest), reversed(kinds), value)


def pseudonymise(docs: DataFrame, text_col: str = "text", key: str | None = None, count_col: str | None = None, undo: bool = False) -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced by pseudonyms.

    ``key`` is that of the session's settings if none is given. Null and empty texts stay as they are. Every row is treated on its own, so repeated rows, ties and
    extra columns are kept. ``count_col``, if given, receives the number of values replaced and takes
    the place of a column of that name.
    """
    text = c(text_col)
    found = F.when(text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    key = key or session_key(docs.sparkSession)
    old_col, new_col = (next(n for n in (f"{name}{k}" for k in range(len(docs.columns) + 1)) if n not in docs.columns) for name in ("found", "new"))
    marked = docs.withColumn(old_col, found).withColumn(new_col, F.transform(old_col, lambda v: pseudonym(v, key, undo)))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.zip_with(between, c(new_col), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.coalesce(F.size(old_col) > 0, F.lit(False))
    out = marked.withColumn(text_col, F.when(changed, joined).otherwise(text))
    if count_col:
        replaced = F.size(F.filter(F.zip_with(old_col, new_col, lambda a, b: a != b), lambda x: x))
        out = out.withColumn(count_col, F.when(changed, replaced).otherwise(0))
    return out.drop(old_col, new_col)


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced, and how many values were replaced in each."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return pseudonymise(docs, count_col="n_replaced")
