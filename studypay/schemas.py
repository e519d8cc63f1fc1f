"""Column layouts of the inputs and of the warehouse tables."""

from __future__ import annotations

#: The twelve columns of the education-cost file, in file order.
COST_COLUMNS = (
    "Country", "City", "University", "Program", "Level", "Duration_Years", "Tuition_USD",
    "Living_Cost_Index", "Rent_USD", "Visa_Fee_USD", "Insurance_USD", "Exchange_Rate",
)

#: Staging widths (characters) of the cost file's text columns.
TEXT_WIDTHS = {"Country": 100, "City": 100, "University": 255, "Program": 255, "Level": 50}

#: Cost columns typed as doubles in staging.
NUMERIC_COLUMNS = (
    "Duration_Years", "Tuition_USD", "Living_Cost_Index", "Rent_USD", "Visa_Fee_USD",
    "Insurance_USD", "Exchange_Rate",
)

#: Fee columns that default to 0 when the file lacks them.
FEE_COLUMNS = ("Visa_Fee_USD", "Insurance_USD", "Rent_USD", "Tuition_USD")

#: Flat posting columns produced from each search result.
POSTING_COLUMNS = (
    "job_id", "country_name", "city_name", "title", "company", "salary_min", "salary_max",
    "salary_currency", "latitude", "longitude", "contract_time", "category", "created_at", "url",
)

#: Raw page columns stored per requested page.
PAGE_COLUMNS = (
    "page_id", "country_code", "country_name", "city", "page", "status", "body", "error", "fetched_at",
)

#: Warehouse tables in load order: dimensions before facts.
WAREHOUSE_TABLES = (
    "DimTerritory", "DimMajor", "DimCompanies", "DimAtributes", "DimDate", "DimCurrency",
    "fact_education_cost", "fact_job_postings",
)

DIM_TERRITORY = ("TeritoryID", "Country", "City", "Longitude", "Latitude", "LivingCostIndex")
DIM_MAJOR = ("UniversitiesID", "UniversityName", "Program", "Degree", "Duration_Years")
DIM_COMPANIES = ("CompanyName", "CompaniesID")
DIM_ATTRIBUTES = ("ContractTypeID", "ContractTypeName", "ContractTime", "JobCategory")
DIM_DATE = ("Date", "DateID")
DIM_CURRENCY = ("CurrencyID", "Money", "CurrencyCode")
FACT_EDUCATION_COST = (
    "EducationID", "University", "location", "Tuition_USD", "Visa_Fee_USD", "Insurance_USD",
    "Rent_USD", "Exchange_Rate",
)
FACT_JOB_POSTINGS = (
    "job_id", "title", "location", "contract_attributes", "salary_min", "salary_mean",
    "salary_max", "url", "company", "created_at", "is_active",
)

#: Raw staging table of landed documents.
RAW_STAGING = ("StagingId", "RawJsonData", "SourceFileName", "LoadDate")

#: Label written into every attribute row: Polish for "fetched from the API".
CONTRACT_TYPE_NAME = "Pobrane z API"
