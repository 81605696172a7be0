-- One row per accession number of each submissions document.
SELECT
    fetch_id,
    filing.key::integer AS position,
    cik,
    if(json_exists(doc, '$.companyName'), doc ->> '$.companyName', '') AS company_name,
    filing.value ->> '$' AS accession_no,
    doc ->> format('$.filings.recent.form[{}]', filing.key) AS form,
    doc ->> format('$.filings.recent.filingDate[{}]', filing.key) AS filed,
    doc ->> format('$.filings.recent.reportDate[{}]', filing.key) AS report_period
FROM (
    SELECT fetch_id, cik, try_cast(body AS json) AS doc
    FROM submissions_docs
    WHERE json_type(doc, '$.filings.recent.accessionNumber') = 'ARRAY'
), json_each(doc, '$.filings.recent.accessionNumber') AS filing
