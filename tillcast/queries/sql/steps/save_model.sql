-- uses: deployed_ses
SELECT * FROM deployed_ses
