"""Replace personal data by surrogates of the same kind and format.

Patterns detect e-mail addresses, network addresses, telephone and card numbers, secret keys and people's names.  A name
is known by a title or an introduction before it, or by a common given name in it.  Once a document names a person, each part of
the name is replaced wherever the document uses it, so "Anna Berg", "Mr. Berg" and "Berg" stay one person.

Each distinct entity, and each part of a name, gets a surrogate from a keyed hash that keeps its length, punctuation, letter case and
script, so the same entity reads the same everywhere.  Entities whose surrogates collide, with each other or with an entity of the
corpus, draw again until all differ; those that still clash after some attempts get longer.
"""

from __future__ import annotations

import hashlib
import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunvault.session import work_dir

#: Common given names by gender and script.  Names that are everyday words as well are left out.
GIVEN = tuple(tuple(names.split()) for names in (
    "Anna Maria Emma Sophie Julia Laura Sarah Elizabeth Jennifer Linda Susan Margaret Emily Hannah Katharina Claudia Petra Monika "
    "Ursula Sabine Marie Camille Isabelle Nathalie Catherine Françoise Élodie Chloé Carmen Lucía Ana Isabel Elena Sofía Marta Fatima Aisha Priya Mei "
    "Olga Ingrid Helen Karen Nancy Barbara Patricia Jessica Amanda Rebecca Rachel Birgit Heike Astrid Giulia Francesca Agnieszka Svetlana Natasha Yuki",
    "John James Robert Michael David William Thomas Daniel Matthew Andrew Peter Paul George Kevin Hans Stefan Andreas Wolfgang "
    "Jürgen Klaus Pierre Jean Jacques François Nicolas Julien Antoine José Juan Carlos Javier Miguel Luis Pablo Alejandro Mohammed Ahmed Raj Wei "
    "Tom Sven Lars Erik Brian Steven Edward Richard Charles Joseph Anthony Jürg Dieter Giovanni Giuseppe Piotr Ivan Sergei Dmitri Hiroshi",
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия Анастасия Дарья",
    "Иван Александр Сергей Дмитрий Андрей Алексей Михаил Николай Владимир Павел Юрий Борис",
    "Μαρία Ελένη Αικατερίνη Βασιλική Σοφία Αγγελική Γεωργία Ιωάννα",
    "Γιώργος Γιάννης Κώστας Δημήτρης Νίκος Παναγιώτης Βασίλης Χρήστος",
))
INITIALS = tuple(tuple(f"{letter}." for letter in letters) for letters in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"))
#: Chinese family names, and letters that are common in given names of women and of men.
CHINESE = ("王李张刘陈杨赵吴周徐孙朱胡郭罗郑梁谢宋唐许邓冯韩曹曾彭萧蔡潘董袁蒋杜苏魏吕沈姚卢傅崔廖谭汪贾", "芳娜静丽艳娟秀霞兰梅玲琳婷慧颖", "伟强磊军勇杰涛超刚斌")
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Herrn Frau Monsieur Madame Mme Mlle Señor Señora Sra Sr Doña Signor Signora "
    "г-н г-жа господин госпожа Господин Госпожа κύριος κυρία Κύριος Κυρία"
).split()
#: Words after which people give their name.
INTRODUCTIONS = ("name is", "Name:", "heiße", "m'appelle", "me llamo", "Nombre:", "Nom:", "зовут", "με λένε")
PART = r"\p{Lu}(?:[\p{L}\p{M}]+|['’]\p{Lu}[\p{L}\p{M}]+)(?:['’]\p{Lu}[\p{L}\p{M}]+)*"
WORD = rf"{PART}(?:-{PART})*"
KNOWN = "(?:" + "|".join(form for names in GIVEN for name in names for form in (name, name.upper())) + r")(?![\p{L}\p{M}])"
TITLED = rf"(?<=(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(INTRODUCTIONS)}) )"
CHINESE_NAME = f"[{CHINESE[0]}][{CHINESE[1]}{CHINESE[2]}]{{1,2}}"

#: Kind and pattern; where two could match at one place, the first does.
PATTERNS = (
    ("email", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]+@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"),
    ("key", r"(?<![\p{L}\p{N}])[0-9a-f]{32,}(?![\p{L}\p{N}])"),
    ("upper key", r"(?<![\p{L}\p{N}])[0-9A-F]{32,}(?![\p{L}\p{N}])"),
    ("address", r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"),
    ("phone", r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
              r"|0\d(?:[ .-]\d\d){4}|\(?0\d{2,4}\)?[ /-]\d{3,4}[ -]?\d{3,5})(?!\d)"),
    ("card", r"(?<![\p{L}\p{N}])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\p{L}\p{N}])"),
    ("token", r"(?<![\p{L}\p{N}_/-])(?:AKIA[0-9A-Z]{16}|(?:sk|pk|gh[a-z]|xox[a-z])[_-][A-Za-z0-9_-]{16,}"
              r"|(?=[A-Za-z0-9_-]{24})(?=(?:[A-Za-z_-]*\d){3})(?=[a-z0-9_-]*[A-Z])(?=[A-Z0-9_-]*[a-z])[A-Za-z0-9_-]+)(?![\p{L}\p{N}])"),
    ("name", CHINESE_NAME),
    ("name", rf"(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?:{KNOWN}(?:[ -]{KNOWN})*(?: \p{{Lu}}\.)?(?: {WORD})?|{TITLED}{WORD}(?: {WORD})?)"),
)
ANY = "|".join(f"(?:{pattern})" for _, pattern in PATTERNS)
#: In documents with names: the same, but every capitalized word and initial by itself instead of whole names.
UNITS = "|".join(f"(?:{pattern})" for _, pattern in PATTERNS[:-1]) + (
    rf"|(?<![\p{{L}}\p{{N}}])(?:{PART}|(?<=\p{{L}} )\p{{Lu}}\.(?= \p{{Lu}}))"
)

#: Attempts before a surrogate gets longer by one more character.
PATIENCE = 4

#: First and last place of blocks whose letters, or digits, stand in for each other.
BLOCKS = (
    (0x0531, 0x0556), (0x0561, 0x0586), (0x05D0, 0x05EA), (0x0620, 0x064A), (0x0660, 0x0669), (0x0671, 0x06D3), (0x06F0, 0x06F9),
    (0x0904, 0x0939), (0x0966, 0x096F), (0x0985, 0x09B9), (0x0A05, 0x0A39), (0x0A85, 0x0AB9), (0x0B85, 0x0BB9), (0x0C05, 0x0C39),
    (0x0C85, 0x0CB9), (0x0D05, 0x0D39), (0x0D85, 0x0DC6), (0x0E01, 0x0E30), (0x0E81, 0x0EB0), (0x1000, 0x102A), (0x10D0, 0x10F0),
    (0x1200, 0x135A), (0x1780, 0x17B3), (0x3041, 0x3096), (0x30A1, 0x30FA), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3),
)


def block(first: int, last: int) -> tuple[str, str]:
    """Pattern of a block, and up to 2,000 of its letters and digits."""
    letters = [c for c in map(chr, range(first, last + 1)) if unicodedata.category(c) in ("Lo", "Ll", "Lu", "Nd")]
    return f"[{chr(first)}-{chr(last)}]", "".join(letters[:2000])


#: Letters a character may become: same script, same case.  Letters and digits of no other row become Latin ones.
ALPHABETS = (
    *((f"[{letters}]", letters) for letters in CHINESE),
    ("[a-z]", "abcdefghijklmnopqrstuvwxyz"),
    ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[ß-öø-ÿ]", "àâäçèéêëîïñóôöùûü"),
    ("[À-ÖØ-Þ]", "ÀÂÄÇÈÉÊËÎÏÑÓÔÖÙÛÜ"),
    ("[α-ω]", "αβγδεζηθικλμνξοπρστυφχψω"),
    ("[а-я]", "абвгдежзиклмнопрстуфхцчшщэюя"),
    ("[А-Я]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ"),
    *(block(*ends) for ends in BLOCKS),
    (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
    (r"\p{N}", "0123456789"),
)


def kind_of(entity: Column) -> Column:
    kinds = [F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in PATTERNS]
    return F.coalesce(*kinds, F.lit("name"))  # without its title a name may match nothing


def surrogate(entity: Column, kind: Column, seed: Column, attempt: Column) -> Column:
    """A stand-in for ``entity``, character by character, as ``seed`` decides.

    ``kind`` and ``seed`` should be columns that are computed already: every character asks for them.

    Digits become digits, hexadecimal keys stay hexadecimal, and each number of a network address stays below 200.  The
    dialling prefix of a telephone number, the first digit of a card, the prefix of a token and the end of a mail domain
    stay.  Later attempts add characters, and draw the numbers of a network address from all 256.
    """
    fixed = F.when(kind == "email", F.regexp_extract(entity, r"(\.[^.@]+)$", 1)).otherwise("")
    head = F.when(kind == "phone", F.regexp_extract(entity, r"^(\+\d{1,3}[ .-]|\(?0)", 1)).when(
        kind == "token", F.regexp_extract(entity, r"^(AKIA|(?:sk|pk|gh[a-z]|xox[a-z])[_-])", 1)
    ).when(kind == "card", F.substring(entity, 1, 1)).otherwise("")
    middle = F.substring(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(fixed))
    more = F.floor(attempt / PATIENCE).cast("int")

    def drawn(character: Column, i: Column, letters: str) -> Column:
        place = F.pmod(F.xxhash64(seed, i), F.lit(len(letters))).cast("int")
        return F.substring(F.lit(letters), place + 1, F.lit(1))

    def swapped(c: Column, i: Column) -> Column:
        out = F.when(kind == "upper key", drawn(c, i, "0123456789ABCDEF"))
        out = out.when(kind == "key", drawn(c, i, "0123456789abcdef"))
        out = out.when(c.rlike(r"[0-9]"), drawn(c, i, "0123456789"))
        for pattern, letters in ALPHABETS:
            out = out.when(c.rlike(pattern), drawn(c, i, letters))
        return out.otherwise(c)

    def number(part: Column, i: Column) -> Column:
        low = F.when(F.length(part) == 3, 100).when(F.length(part) == 2, 10).otherwise(0)
        span = F.when(F.length(part) == 3, 100).when(F.length(part) == 2, 90).otherwise(10)
        return F.when(more > 0, F.pmod(F.xxhash64(seed, i), F.lit(256))).otherwise(low + F.pmod(F.xxhash64(seed, i), span)).cast("string")

    letters = F.array_join(F.transform(F.split(middle, ""), swapped), "")
    numbers = F.array_join(F.transform(F.split(entity, r"\."), number), ".")
    added = F.substring(F.when(kind.isin("phone", "card"), F.translate(seed, "abcdef", "012345")).otherwise(F.lower(seed)), F.lit(1), more)
    plain = F.when(kind == "email", F.concat(added, letters, fixed)).otherwise(F.concat(head, letters, added))

    # A name grows by letters like its last one.
    longer = F.concat(F.split(entity, ""), F.array_repeat(F.substring(entity, -1, 1), more))
    name = F.array_join(F.transform(longer, swapped), "")
    return F.when(kind == "address", numbers).when(kind == "name", name).otherwise(plain)


def renaming(key: str) -> dict[str, str]:
    """Stand-ins of the common given names and of initials: others of the same gender and script, all different.

    The names of a class stand in a circle whose order depends on ``key``; each becomes the next.
    """
    new = {}
    for names in (*GIVEN, *INITIALS):
        circle = sorted(names, key=lambda name: hashlib.sha256(f"{key}\0{name}".encode()).digest())
        for name, other in zip(circle, circle[1:] + circle[:1]):
            new |= {name: other, name.upper(): other.upper()}
    return new


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Give each distinct ``entity`` a ``surrogate`` that no other entity has, and tell whether it is a ``name``.

    Common given names and initials change places among themselves.  No other surrogate is an entity itself.  One wanted by several
    goes to the first of them; the others draw again with the next attempt number.
    """
    new = renaming(key)
    common = F.create_map(*[F.lit(text) for pair in new.items() for text in pair])
    distinct = entities.select("entity").filter("entity is not null").distinct().withColumns({
        "common": F.try_element_at(common, "entity"), "kind": kind_of(F.col("entity")),
    }).checkpoint()
    given = distinct.filter("common is null").select("entity", "kind", F.lit(0).alias("attempt"))
    seed = F.sha2(F.concat_ws("\0", F.lit(key), F.col("attempt").cast("string"), "entity"), 256)
    while True:
        drawn = given.withColumn("seed", seed).withColumn("surrogate", surrogate(*map(F.col, ("entity", "kind", "seed", "attempt"))))
        taken = given.select(F.col("entity").alias("surrogate"), F.lit(True).alias("real"))
        nth = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "entity"))
        real = F.coalesce("real", F.lit(False)) | F.col("surrogate").isin(*new)
        drawn = drawn.join(taken, "surrogate", "left").withColumn("clash", real | (nth > 1))
        drawn = drawn.select("entity", "kind", "attempt", "surrogate", "clash").checkpoint()
        if drawn.filter("clash").isEmpty():
            break
        given = drawn.select("entity", "kind", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt")).checkpoint()
    renamed = distinct.filter("common is not null").select("entity", F.col("common").alias("surrogate"), F.lit(True).alias("name"))
    return drawn.select("entity", "surrogate", (F.col("kind") == "name").alias("name")).unionByName(renamed)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace detected entities in column ``text`` and add ``entities``, the number replaced.

    Equal entities get equal surrogates in all documents; different ones never share one.  The surrogates depend on
    ``key`` and the corpus alone, so keep the key secret.  A null text stays null and has 0.  ``doc_id`` may be null or repeated; all
    other columns stay.
    """
    work_dir(docs.sparkSession)
    text = F.col("text")
    # Rows that agree in id and text get the same result, so they may share a key.
    own = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\0"), text))
    found = docs.select("doc_id", "text", F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("found")).filter(F.size("found") > 0)
    names = F.filter("found", lambda x: kind_of(x) == "name")
    single = F.filter("found", lambda x: kind_of(x) != "name")
    parts = F.flatten(F.transform(names, lambda x: F.split(x, "[ -]")))
    stored = found.select(
        own.alias("key"), "found", F.array_union(single, parts).alias("wanted"), F.when(F.size(names) > 0, F.regexp_extract_all(text, F.lit(UNITS), F.lit(0))).alias("units")
    ).checkpoint()
    wanted = stored.select("key", F.explode("wanted").alias("entity")).distinct()
    known = wanted.join(assign_surrogates(wanted, key), "entity")
    # A document's capitalized words meet the parts of its names; the others stay as they are.
    uses = stored.select("key", F.col("units").isNotNull().alias("named"), F.posexplode(F.coalesce("units", "found")).alias("place", "entity"))
    use = F.struct("place", F.coalesce("surrogate", "entity").alias("text"), F.col("surrogate").isNotNull().alias("new"), F.coalesce("name", F.lit(False)).alias("name"))
    lists = uses.join(known, ["key", "entity"], "left").groupBy(F.col("key").alias("__key"), F.col("named").alias("__named")).agg(
        F.array_sort(F.collect_set(use)).alias("__uses")
    )
    rest = F.when(F.col("__named"), F.split(text, UNITS, -1)).otherwise(F.split(text, ANY, -1))
    pieces = F.transform("__rest", lambda piece, i: F.concat(piece, F.coalesce(F.get("__uses", i)["text"], F.lit(""))))

    def begins(use: Column, i: Column) -> Column:
        """Whether a replaced use is the first part of its name; other kinds always are."""
        before = F.when(i > 0, F.get("__uses", i - 1)["name"]) & F.get("__rest", i).isin(" ", "-")
        return (use["new"] & ~(use["name"] & F.coalesce(before, F.lit(False)))).cast("int")

    counted = F.aggregate(F.transform("__uses", begins), F.lit(0), lambda n, one: n + one)
    joined = docs.drop("entities", "__uses", "__key", "__named", "__rest").withColumn("__key", own).join(lists, "__key", "left")
    replaced = joined.withColumn("__rest", F.when(F.col("__uses").isNotNull(), rest)).withColumns({
        "text": F.when(F.col("__uses").isNull(), text).otherwise(F.array_join(pieces, "")),
        "entities": F.coalesce(counted, F.lit(0)),
    })
    return replaced.drop("__uses", "__key", "__named", "__rest")
