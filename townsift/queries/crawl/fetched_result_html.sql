-- The result pages among the recorded answers.
-- needs: fetch_urls
SELECT body AS html FROM fetch_urls WHERE regexp_matches(url, '^https://jobs.example.com/(search|more)\?')
