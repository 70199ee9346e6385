-- The column seniority, unless it is vague and the column title gives the tier away.
CASE WHEN seniority IN ('Junior', 'Senior', 'Lead') THEN seniority
     WHEN regexp_matches(lower(title),
         ' lead|lead |principal|head of|engineering manager|johtava|päällikkö')
     THEN 'Lead'
     WHEN regexp_matches(lower(title),
         'senior| sr |sr\.|experienced|expert|vanhempi|pääsuunnittelija')
     THEN 'Senior'
     WHEN regexp_matches(lower(title),
         'junior|jr\.| jr |entry[- ]level|trainee|harjoittelija|graduate|intern|kesätyö')
     THEN 'Junior'
     ELSE seniority END
