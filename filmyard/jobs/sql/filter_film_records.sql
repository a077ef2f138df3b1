-- uses: judged_pages
SELECT rec_no, verdict, url FROM judged_pages
