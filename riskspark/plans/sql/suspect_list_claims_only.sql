WITH la AS (
{{suspect_list_all}}
)
SELECT * FROM la
WHERE reason IN ('Prior coding history', 'Comorbidity suspect', 'Medication suspect')
