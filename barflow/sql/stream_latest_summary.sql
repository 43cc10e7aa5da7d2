-- uses: summary_table
SELECT * FROM summary_table
