SELECT seq, id, data['user_id'] AS user_id, data['nick_name'] AS nick_name, data['sku_id'] AS sku_id,
    data['spu_id'] AS spu_id, data['order_id'] AS order_id, rowkey AS appraise_code, info.dic_name AS appraise_name,
    data['comment_txt'] AS comment_txt, data['create_time'] AS create_time, data['operate_time'] AS operate_time
FROM inserts JOIN dim_base_dic ON rowkey = data['appraise'] WHERE tbl = 'comment_info'
