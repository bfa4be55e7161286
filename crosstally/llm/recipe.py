"""The default training mix: the source-to-domain mapping and the sampling weights."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from crosstally.llm.mixing import Level, mix

DEFAULT_DOMAIN = "web"
DOMAINS = {
    "reference": ["src10", "src11", "src12", "src13", "src14"],
    "community": ["src15", "src16", "src17", "src18", "src19"],
}

LEVELS = (
    Level("domain", {"web": 0.5, "reference": 0.3, "community": 0.2}),
    Level("lang", {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}, other=0.02),
    Level("source", power=0.5),
)

SHARE_OF_CORPUS = 0.8
MAX_EPOCHS = 2
SEED = 42


def training_mix(docs: DataFrame) -> DataFrame:
    """Derive each document's ``domain`` from its source and sample with :func:`mixing.mix`."""
    source = col("source").cast("string")
    domain_cases = (
        when(source.isin(sources), domain) for domain, sources in DOMAINS.items()
    )
    docs_with_domain = docs.withColumn(
        "domain", coalesce(*domain_cases, lit(DEFAULT_DOMAIN))
    )
    return mix(
        docs_with_domain,
        LEVELS,
        share=SHARE_OF_CORPUS,
        max_epochs=MAX_EPOCHS,
        seed=SEED,
    )
