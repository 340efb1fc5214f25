SELECT line_no, gender,
       CASE WHEN upper(gender) IN ('M', 'F') THEN upper(gender)
            WHEN gender IS NOT NULL THEN 'other' END AS side
FROM users
