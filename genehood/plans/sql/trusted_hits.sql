SELECT p.*, c.tc_seq FROM projected p JOIN cutoffs c USING (query_name)
WHERE c.tc_seq IS NOT NULL AND p.full_score >= c.tc_seq
