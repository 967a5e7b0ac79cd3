"""The CRM's typed tables: every landed entity in Silver, and the business tables in Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bronzeline.operators.models import EntityModel, published_rows, write_models
from bronzeline.plans.zones import table_path
from bronzeline.workspace import read_table, scratch_path

FLAG = ("boolean",)


def _same(*names: str) -> dict[str, str]:
    return {n: n for n in names}


ACCOUNT = ("AccountId", "AccountNumber", "Name", "BillingCountry", "ParentId", "RegistrationDate",
           "CorruptionPerceptionIndex", "IsStrategicRelationship", "IsDeleted")
ENTITIES = [
    EntityModel(
        "account",
        dict.fromkeys(ACCOUNT) | {
            "RegistrationDate": ("date",), "CorruptionPerceptionIndex": ("decimal", 18, 2), "IsStrategicRelationship": FLAG, "IsDeleted": FLAG,
        },
        {"client": _same(*ACCOUNT),
         "fundingclient": {"FundingClientID": "AccountId", "FundingAccountNumber": "AccountNumber", "FundingClientName": "Name"}},
    ),
    EntityModel(
        "clienttype", {"ClientTypeCode": None, "ClientTypeName": None, "IsDefault": FLAG},
        {"clienttype": _same("ClientTypeCode", "ClientTypeName")},
    ),
    EntityModel(
        "company", {"CompanyID": None, "CompanyCode": None, "CompanyName": None, "CurrencyCode": None, "IsActive": FLAG},
        {"company": _same("CompanyID", "CompanyCode", "CompanyName")},
    ),
    EntityModel(
        "region", {"RegionID": None, "RegionCode": None, "RegionName": None, "CompanyCode": None, "CurrencyCode": None, "IsActive": FLAG},
        {"region": _same("RegionID", "RegionCode", "RegionName", "CurrencyCode")},
    ),
    EntityModel(
        "marketsegment", {"MarketSegmentCode": None, "MarketSegment": None, "MarketSubSegment": None},
        {"marketsegment": _same("MarketSegmentCode", "MarketSegment", "MarketSubSegment")},
    ),
    EntityModel(
        "serviceline",
        {"ServiceLineID": None, "OpportunityId": None, "ServiceLineCode": None, "ServiceLineName": None, "OpportunityCode": None,
         "Fee": ("decimal", 5, 2), "IsDeleted": FLAG},
        {"serviceline": _same("ServiceLineID", "OpportunityId", "ServiceLineCode", "ServiceLineName", "Fee")},
    ),
    EntityModel(
        "profilecategory",
        {"ProfileCategoryID": None, "OpportunityId": None, "ProfileCategory": None, "ProfileCategoryLabel": None, "IsActive": FLAG},
        {"profilecategory": _same("ProfileCategoryID", "OpportunityId", "ProfileCategory", "ProfileCategoryLabel")},
    ),
    EntityModel(
        "strategicsubcategory",
        {"CategoryID": None, "OpportunityId": None, "Category": None, "Subcategory": None, "OpportunityCode": None, "IsDeleted": FLAG},
        {"strategicsubcategory": _same("CategoryID", "OpportunityId", "Category", "Subcategory")},
    ),
]


def publish_gold_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Convert every landed entity to its typed Silver table and publish the Gold tables it feeds.

    Returns one row per landed row and Gold table, with the values that failed to convert.
    """
    root = root or scratch_path(spark, "lakehouse")
    silver = table_path(root, "silver")
    write_models(
        spark, read_table(spark, data_dir, "landing_entity"), "entity", "entity_row", ENTITIES,
        silver, table_path(root, "gold"), f"{root}/Files/Staging/CRM/entities",
    )
    return published_rows(spark, "entity_row", ENTITIES, silver)
