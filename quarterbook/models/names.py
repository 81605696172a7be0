"""Model names used for storage, testing and reporting."""

STAGED_FACTS = "stg_companyfacts"
STAGED_SUBMISSIONS = "stg_submissions"
NORMALIZED_FACTS = "facts_normalized"
FACTS = "fact_full_build"
COMPANIES = "dim_company"
CONCEPTS = "dim_concept"
SNAPSHOT = "company_snapshot"
