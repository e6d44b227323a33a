CASE WHEN json_type(doc, '$1') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN doc ->> '$1' END
