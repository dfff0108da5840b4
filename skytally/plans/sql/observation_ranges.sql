SELECT doc_id, seq, receiver_id, distance_nm FROM accepted
