SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY together DESC, other)::INT AS rank, other, together,
       together / held AS confidence
FROM joint_uses JOIN holders USING (tag)
QUALIFY rank <= 5
