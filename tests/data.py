"""Small hand-written tables and feed files for tests.

All names, emails and comments here are made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewlake.schemas import CUSTOMERS, LANDING, PRODUCTS, RAW_WEB_FEEDBACK, RAW_XML_REVIEWS, REVIEWS
from reviewlake.sources.store import Tables

RUN_DAY = datetime.datetime(2024, 6, 15, 9, 30)


def empty_store(spark: SparkSession, products=None) -> Tables:
    prods = products if products is not None else [
        (1, "Desk Lamp", "Lighting", "24.50"),
        (2, "Garden Hose", "Garden", "31.00"),
        (4, "Rain Coat", "Clothing", "88.00"),
    ]
    import decimal
    return Tables(
        customers=spark.createDataFrame([], CUSTOMERS),
        products=spark.createDataFrame([(a, b, c, decimal.Decimal(d)) for a, b, c, d in prods], PRODUCTS),
        reviews=spark.createDataFrame([], REVIEWS),
        raw_web_feedback=spark.createDataFrame([], RAW_WEB_FEEDBACK),
        raw_xml_reviews=spark.createDataFrame([], RAW_XML_REVIEWS),
    )


def landing(spark: SparkSession, files: list[tuple[str, datetime.datetime, str]]) -> DataFrame:
    return spark.createDataFrame(files, LANDING)


# One file of each feed.  The survey file holds a rating out of range and a comment
# sent twice, the web file a customer nobody introduced, the external file a repeated
# comment; product 3, which external reviews point at, is not in the catalogue.
SAMPLE_CSV = (
    "customer_id,name,email,region,rating,comments,review_date\n"
    '11,Noor Haddad,noor@mail.test,East,2,"Arrived late, box torn",2023-11-05\n'
    "12,Mika Sato,mika@mail.test,Central,5,Bright and quiet,2023-11-20\n"
    "13,Ines Prado,ines@mail.test,East,9,Fine,2023-12-02\n"
    "12,Mika Sato,mika@mail.test,Central,4,bright and QUIET ,2023-12-09\n"
)
SAMPLE_JSON = """[
  {"rating": 4, "customer_id": 11, "comments": "Sturdy hose"},
  {"rating": 5, "customer_id": 13, "comments": "Never introduced"},
  {"rating": 1, "customer_id": 12, "comments": "Poor fit, slow refund"}
]"""
SAMPLE_XML = """<reviews>
  <review><rating>3</rating><comments>Average, does the job</comments><customer_id>12</customer_id></review>
  <review><rating>5</rating><comments>Works</comments><customer_id>11</customer_id></review>
  <review><rating>4</rating><comments>works</comments><customer_id>11</customer_id></review>
</reviews>"""


def sample_landing(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "survey": landing(spark, [("landing/survey/customer_survey.csv", RUN_DAY, SAMPLE_CSV)]),
        "web": landing(spark, [("landing/web/web_feedback.json", RUN_DAY, SAMPLE_JSON)]),
        "external": landing(spark, [("landing/external/external_reviews.xml", RUN_DAY, SAMPLE_XML)]),
    }
