-- uses: similarity_report
SELECT * FROM similarity_report
