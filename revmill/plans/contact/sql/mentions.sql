-- uses: list_entries
SELECT * FROM list_entries WHERE leadid <> ''
