"""Name lexicons: tables with ``word`` and ``kind`` columns, where ``kind`` is ``given``, ``surname`` or ``stop``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.catalog import SCHEMAS, is_table_path, read_as

# The default lexicon: common Russian given names, common surnames, and capitalized stop words (not person names).
DEFAULT_WORDS = {
    "given": """
        Александр Алексей Андрей Анна Виктор Владимир Дмитрий Екатерина Елена Иван Мария Михаил Наталья Ольга Павел
        Петр Сергей Татьяна Юлия Игорь Николай Светлана
    """,
    "surname": """
        Иванов Петров Сидоров Смирнов Кузнецов Попов Васильев Соколов Михайлов Новиков Федоров Морозов Волков
        Алексеев Лебедев Семенов
    """,
    "stop": """
        России Россия После Однако При Это Для Также Так Российской Кроме Согласно Германии Украины Как Если Его
        Федерации Франции Например Республики Совета Северной Москвы Москва Петербург СССР США Европы
    """,
}


def read_lexicon(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a lexicon from a ``.parquet`` table or a headerless ``word,kind`` CSV, defaulting to ``DEFAULT_WORDS``."""
    schema = SCHEMAS["name_lexicon"]
    if path is None:
        entries = [
            (word, kind)
            for kind, words in DEFAULT_WORDS.items()
            for word in words.split()
        ]
        return spark.createDataFrame(entries, schema)
    if is_table_path(path):
        return read_as(spark, path, "name_lexicon")
    return spark.read.csv(path, schema, mode="FAILFAST")
