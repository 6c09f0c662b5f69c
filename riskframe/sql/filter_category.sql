SELECT * FROM bureau WHERE CREDIT_ACTIVE = 'Active'
