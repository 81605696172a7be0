-- The first day on which a filing's figures and listing had come within 100 days of each other.
SELECT cik, accession_no, min(greatest(figures.run_date, listing.run_date)) AS matched_on
FROM (SELECT DISTINCT cik, accn AS accession_no, run_date FROM raw_companyfacts) AS figures
JOIN raw_submissions AS listing USING (cik, accession_no)
WHERE abs(figures.run_date - listing.run_date) <= 100
GROUP BY cik, accession_no
