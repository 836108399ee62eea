-- JSON notification per mailing-list row; values are strings, a NULL e-mail is null.
SELECT bill_id,
       CAST(to_json(struct_pack(email := email, name := full_name,
                                bill_id := CAST(bill_id AS VARCHAR),
                                card_id := CAST(card_id AS VARCHAR),
                                file_name := file_name)) AS VARCHAR) AS payload
FROM {{mailing_list}} m
