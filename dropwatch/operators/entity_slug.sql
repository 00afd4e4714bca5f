SELECT company, replace(company, ' ', '') AS company_slug, replace(en_brand, ' ', '') AS brand_slug FROM publishers
